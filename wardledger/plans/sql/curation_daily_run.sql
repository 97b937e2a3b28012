WITH raw AS (
    -- The first of the three loads that would take a row: create, day one's or day two's append.
    SELECT *,
           CASE WHEN NOT about.is_early THEN 3
                WHEN about.full_load_reason IS NULL THEN 2
                ELSE 1 END AS load_no
    FROM measured
    WHERE about.feed = 'raw'
),
loaded AS (
    SELECT * FROM raw
    WHERE snapshot_date IS NOT NULL OR load_no = 1
    QUALIFY load_no = min(load_no) OVER (PARTITION BY snapshot_date, reject_reason IS NULL)
)
SELECT 'metrics' AS target, * EXCLUDE (about, load_no)
FROM loaded
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, facility_id ORDER BY about.preference) = 1
UNION ALL
SELECT 'rejects', * EXCLUDE (about, load_no)
       REPLACE (if(load_no = 1, about.full_load_reason, reject_reason) AS reject_reason)
FROM loaded
WHERE loaded.reject_reason IS NOT NULL
