SELECT split_part(source_key, '/', 2) AS snapshot_date, source_key, facility_id, facility_name,
       location.state, employee_count, bronze.snapshot_date AS record_snapshot_date
FROM bronze
WHERE regexp_matches(source_key, '^batch/2025-08-1[0-3]/')
