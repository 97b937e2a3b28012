SELECT state_code, date_trunc('week', snapshot_date)::DATE AS week_start,
       count(DISTINCT facility) AS facilities, count(*) AS records
FROM eligible
WHERE accredited_until >= snapshot_date
GROUP BY CUBE (state_code, week_start)
HAVING count(*) > 0
