SELECT facility AS facility_id, name AS facility_name, state_code, snapshot_date,
       count(*) AS expiring_count, min(expiry) AS next_expiry,
       accredited_until <= DATE '2026-02-15' AS loses_all
FROM (SELECT *, unnest(terms, recursive := true) FROM latest)
WHERE expiry BETWEEN DATE '2025-08-15' AND DATE '2026-02-15'
GROUP BY ALL
