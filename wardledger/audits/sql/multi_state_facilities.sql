SELECT facility AS facility_id, snapshot_date, count(DISTINCT state_code) AS state_count,
       string_agg(DISTINCT state_code, ',' ORDER BY state_code) AS state_codes,
       count(DISTINCT state_code) FILTER (accredited_until >= DATE '2025-08-15') AS counted_in
FROM eligible
GROUP BY facility, snapshot_date
HAVING state_count > 1
