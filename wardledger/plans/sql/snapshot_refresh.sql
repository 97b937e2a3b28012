WITH marked AS (
    SELECT *, about.source_key IN (SELECT source_key FROM resent_records) AS corrected,
           snapshot_date IS NOT NULL AND bool_or(
               about.source_key IN (SELECT source_key FROM resent_records)
           ) OVER (PARTITION BY snapshot_date) AS refreshed
    FROM measured
    WHERE about.feed IN ('typed', 'resent')
),
standing AS (
    SELECT * EXCLUDE (corrected, refreshed)
           REPLACE (if(refreshed, reject_reason, about.full_load_reason) AS reject_reason)
    FROM marked
    WHERE if(about.feed = 'resent', refreshed, NOT (refreshed AND corrected))
)
SELECT 'metrics' AS target, * EXCLUDE (about)
FROM standing
WHERE reject_reason IS NULL AND facility_id IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, facility_id ORDER BY about.preference) = 1
UNION ALL
SELECT 'rejects', * EXCLUDE (about) FROM standing WHERE reject_reason IS NOT NULL
