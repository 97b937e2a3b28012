SELECT facility AS facility_id,
       list_sort(list_distinct([nullif(trim(item, :spaces), '')
                                FOR item IN flatten(list(services))])) AS services,
       list_sort(list_distinct([nullif(trim(lab.lab_name, :spaces), '')
                                FOR lab IN flatten(list(labs))])) AS lab_names,
       list_sort(list_distinct([nullif(trim(item, :spaces), '')
                                FOR item IN flatten([lab.certifications
                                                     FOR lab IN flatten(list(labs))])]))
           AS certifications
FROM valid_records
GROUP BY facility
