SELECT snapshot_date, id AS facility_id, count(*) AS records,
       count(DISTINCT (name, employee_count, service_count, first_expiry)) AS variants,
       count(DISTINCT name) AS names, count(DISTINCT source_key) AS files,
       min(employee_count) AS min_employee_count, max(employee_count) AS max_employee_count
FROM valid_records
GROUP BY snapshot_date, id
HAVING variants > 1
