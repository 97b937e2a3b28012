SELECT notice_id, sent_at, records[1].source_key AS source_key,
       CASE WHEN records IS NULL THEN 'manual'
            WHEN records[1].source_key LIKE 'batch/%.jsonl' THEN 'run'
            ELSE 'skip' END AS action,
       count(*) AS deliveries,
       coalesce(len([1 FOR later IN records[2:] IF later.source_key LIKE 'batch/%.jsonl']), 0)
           AS ignored_triggers
FROM arrival_notices
GROUP BY notice_id, sent_at, records
