SELECT snapshot_date, (landed_at AT TIME ZONE 'UTC')::DATE - snapshot_date AS days_late,
       count(*) AS records, count(DISTINCT source_key) AS files,
       count(*) FILTER (NOT starts_with(source_key, 'batch/' || snapshot_date || '/')) AS misfiled,
       sum(count(*)) OVER (PARTITION BY snapshot_date ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY snapshot_date) AS cumulative_share
FROM facility_records
WHERE snapshot_date IS NOT NULL
GROUP BY snapshot_date, days_late
