SELECT *, len([flag FOR flag IN [bad_id, bad_name, bad_employee_count, bad_state,
                                 no_accreditations, no_snapshot_date] IF flag]) AS violations
FROM (SELECT source_key, line_no, facility_id,
             facility NOT LIKE 'FAC%' AS bad_id,
             coalesce(name, '') = '' AS bad_name,
             coalesce(employee_count, -1) < 0 AS bad_employee_count,
             state_code NOT IN (SELECT state_code FROM state_names) AS bad_state,
             coalesce(len(accreditations), 0) = 0 AS no_accreditations,
             snapshot_date IS NULL AS no_snapshot_date
      FROM records)
WHERE violations > 0 OR bad_id IS NULL OR bad_state IS NULL
