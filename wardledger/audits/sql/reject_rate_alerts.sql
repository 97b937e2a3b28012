WITH daily AS (
    SELECT snapshot_date, count(*) AS total, count(reason) AS bad
    FROM records WHERE snapshot_date IS NOT NULL GROUP BY ALL
)
SELECT snapshot_date, total AS records, bad AS rejects, bad / total AS reject_rate,
       sum(bad) OVER week / sum(total) OVER week AS baseline_rate,
       (bad * sum(total) OVER week > 2 * total * sum(bad) OVER week) IS TRUE AS alert
FROM daily
WINDOW week AS (ORDER BY snapshot_date
                RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
