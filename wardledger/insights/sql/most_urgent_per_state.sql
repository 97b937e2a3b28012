SELECT state_code,
       row_number() OVER (PARTITION BY state_code
                          ORDER BY accredited_until, employee_count DESC, facility) AS position,
       facility AS facility_id, name AS facility_name, employee_count, accredited_until,
       accredited_until - DATE '2025-08-15' AS days_left
FROM latest JOIN state_names USING (state_code)
WHERE days_left BETWEEN 0 AND 180
QUALIFY position <= 10
