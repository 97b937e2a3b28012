WITH cells AS (
    SELECT snapshot_date,
           unnest(['facility_id', 'facility_name', 'address', 'city', 'state', 'zip',
                   'employee_count', 'services', 'labs', 'accreditations']) AS field,
           unnest([facility_id, facility_name, location.address, location.city, location.state,
                   location.zip, employee_count::VARCHAR]) AS content,
           unnest([length(facility_id), length(facility_name), length(location.address),
                   length(location.city), length(location.state), length(location.zip),
                   employee_count, len(services), len(labs), len(accreditations)]) AS size
    FROM facility_records
)
SELECT snapshot_date, field, count(*) AS records, count(*) - count(size) AS null_values,
       count(*) FILTER (coalesce(trim(content, :spaces) = '', size = 0)) AS empty_values,
       if(field IN ('services', 'labs', 'accreditations'), NULL, count(DISTINCT content))
           AS distinct_values,
       min(size) AS min_size, max(size) AS max_size
FROM cells
GROUP BY snapshot_date, field
