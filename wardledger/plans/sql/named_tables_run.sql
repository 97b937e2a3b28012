WITH raw AS (
    SELECT *, if(is_early, 1, 2) AS since,
           -- The first of the three loads that would take a row: create, or one of the appends.
           CASE WHEN NOT is_early THEN 3 WHEN full_load_reason IS NULL THEN 2 ELSE 1 END AS load_no
    FROM all_records LEFT JOIN state_names USING (state_code)
    WHERE feed = 'raw'
),
loaded AS (
    SELECT * FROM raw
    WHERE snapshot_date IS NOT NULL OR load_no = 1
    QUALIFY load_no = min(load_no) OVER (PARTITION BY snapshot_date, reason IS NULL)
),
curated AS (SELECT DISTINCT snapshot_date, id, since FROM loaded WHERE reason IS NULL),
counts AS (
    SELECT snapshot_date, since,
           count(DISTINCT facility)
               FILTER (accredited_until >= if(is_early, DATE '2025-08-10', DATE '2025-08-15')) AS n
    FROM raw
    WHERE reason IS NULL AND state_name IS NOT NULL
    GROUP BY snapshot_date, state_code, since
    QUALIFY since = min(since) OVER (PARTITION BY snapshot_date, state_code)
),
turned_down AS (
    SELECT snapshot_date, id, min(since) AS since
    FROM raw
    WHERE reason IS NOT NULL OR (state_code IS NOT NULL AND state_name IS NULL)
    GROUP BY snapshot_date, id, state_code, reason
),
figures (snapshot_date, since, figure, n) AS (
    SELECT snapshot_date, since, 'raw', 1 FROM raw
    UNION ALL SELECT snapshot_date, since, 'metric', 1 FROM curated
    UNION ALL SELECT snapshot_date, since, 'reject', 1 FROM loaded WHERE reason IS NOT NULL
    UNION ALL SELECT snapshot_date, since, 'state', n FROM counts
    UNION ALL SELECT snapshot_date, since, 'state reject', 1 FROM turned_down
    UNION ALL
    SELECT snapshot_date, min(greatest(curated.since, turned_down.since)), 'both', 1
    FROM curated JOIN turned_down USING (snapshot_date, id)
    GROUP BY snapshot_date, id
)
SELECT delivery, snapshot_date,
       count(*) FILTER (figure = 'raw') AS raw_rows,
       count(*) FILTER (figure = 'metric') AS metric_rows,
       count(*) FILTER (figure = 'reject') AS reject_rows,
       count(*) FILTER (figure = 'state') AS state_rows,
       count(*) FILTER (figure = 'state reject') AS state_reject_rows,
       sum(if(figure = 'state', n, 0))::BIGINT AS accredited,
       count(*) FILTER (figure = 'both') AS curated_but_rejected
FROM figures JOIN range(1, 3) AS deliveries (delivery) ON since <= delivery
GROUP BY delivery, snapshot_date
