WITH announced AS (
    SELECT *, split_part(source_key, '/', 2) AS folder
    FROM (SELECT notice_id, sent_at, unnest(records).source_key AS source_key FROM arrival_notices)
    WHERE regexp_full_match(source_key, '(?s)batch/.*\.jsonl(\.gz)?')
),
marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY folder ORDER BY sent_at)
                        + INTERVAL 30 MINUTES AS after_silence
    FROM announced
)
SELECT folder, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(DISTINCT notice_id) AS notices, count(DISTINCT source_key) AS files
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY folder ORDER BY sent_at)
                    AS session_no
      FROM marked)
GROUP BY folder, session_no
