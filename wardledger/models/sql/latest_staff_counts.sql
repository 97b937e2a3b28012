SELECT facility AS facility_id,
       CASE WHEN (employee_count >= 0) IS NOT TRUE THEN 'missing'
            WHEN facility[-1] IN ('0', '5') THEN 'test' ELSE 'train' END AS split,
       employee_count
FROM records
WHERE facility LIKE 'FAC%' AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility
                           ORDER BY (snapshot_date, landed_at, source_key, line_no) DESC) = 1
