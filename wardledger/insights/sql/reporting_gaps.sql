WITH seen AS (SELECT * FROM daily_status WHERE snapshot_date <= DATE '2025-08-15'),
gaps AS (
    SELECT facility AS facility_id, snapshot_date AS last_seen,
           lead(snapshot_date) OVER (PARTITION BY facility ORDER BY snapshot_date) AS next_seen,
           coalesce(next_seen, DATE '2025-08-15') - last_seen AS gap_days
    FROM seen
)
SELECT *, (SELECT count(*) FROM (SELECT DISTINCT snapshot_date FROM seen)
           WHERE snapshot_date - last_seen BETWEEN 1 AND gap_days - 1) AS missed_snapshots
FROM gaps
WHERE gap_days > 14
