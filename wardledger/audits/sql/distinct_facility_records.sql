SELECT facility AS facility_id, nullif(name, '') AS facility_name, employee_count, state_code,
       snapshot_date, len(accreditations) AS accreditation_count, count(*) OVER same AS copies,
       source_key, line_no
FROM records
WINDOW same AS (PARTITION BY facility, nullif(name, ''), employee_count, state_code, snapshot_date,
                             to_json(accreditations)::VARCHAR)
QUALIFY row_number() OVER (same ORDER BY source_key, line_no) = 1
