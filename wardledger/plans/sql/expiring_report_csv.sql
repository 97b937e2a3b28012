WITH report AS (
    SELECT row_number() OVER (ORDER BY origin) AS position,
           [facility_id, facility_name, address, city, state, zip, employee_count::VARCHAR,
            accreditation_body, accreditation_id, valid_until, days_until_expiry::VARCHAR,
            run_date, snapshot_date] AS cells
    FROM expiring
)
SELECT position,
       array_to_string([if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"',
                           coalesce(cell, '')) FOR cell IN cells], ',') AS record_text
FROM report
UNION ALL
SELECT 0, 'facility_id,facility_name,address,city,state,zip,employee_count,accreditation_body,'
          || 'accreditation_id,valid_until,days_until_expiry,run_date,snapshot_date'
FROM report
WHERE position = 1
