SELECT snapshot_date, facility AS facility_id, count(*) AS records,
       sum(count(*)) OVER (PARTITION BY snapshot_date) AS snapshot_records
FROM records
WHERE snapshot_date IS NOT NULL AND facility IS NOT NULL
GROUP BY snapshot_date, facility
