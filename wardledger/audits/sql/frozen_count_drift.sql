WITH triggers AS (
    SELECT DISTINCT landed_at AS frozen_at FROM records WHERE source_key LIKE 'batch/%.jsonl'
),
opened AS (
    SELECT *, min(landed_at) OVER (PARTITION BY state_code, snapshot_date) AS opened_at,
           if(accredited_until >= DATE '2025-08-15', facility, NULL) AS counted
    FROM eligible
)
SELECT state_code, snapshot_date, frozen_at,
       if(frozen_at IS NULL, NULL, count(DISTINCT counted) FILTER (landed_at <= frozen_at))
           AS frozen_count,
       count(DISTINCT counted) AS final_count,
       final_count - frozen_count AS missed
FROM opened ASOF LEFT JOIN triggers ON opened_at <= frozen_at
GROUP BY state_code, snapshot_date, frozen_at
