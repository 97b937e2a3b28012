SELECT * EXCLUDE (reject_reason, about)
FROM measured
WHERE about.feed = 'typed' AND reject_reason IS NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, facility_id ORDER BY about.preference) = 1
