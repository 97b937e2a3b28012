WITH named AS (
    SELECT notice_id, sent_at, unnest(records).source_key AS source_key,
           records[1].source_key AS first_key
    FROM arrival_notices
)
SELECT source_key, landed_at, count(DISTINCT notice_id) AS notices, min(sent_at) AS first_sent_at,
       CASE WHEN landed_at IS NULL THEN 'unlisted'
            WHEN notices = 0 THEN 'unannounced'
            WHEN count(*) FILTER (source_key = first_key) = 0 THEN 'hidden'
            WHEN first_sent_at > landed_at + INTERVAL 600 SECONDS THEN 'slow'
            ELSE 'ok' END AS status
FROM landed_files FULL JOIN named USING (source_key)
WHERE source_key IS NOT NULL
GROUP BY source_key, landed_at
