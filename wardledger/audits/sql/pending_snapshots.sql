SELECT target, snapshot_date, count(*) AS records, count(DISTINCT source_key) AS files,
       min(landed_at) AS first_landed_at
FROM (SELECT *, unnest(['metrics', 'rejects']) AS target FROM records)
WHERE snapshot_date IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(is_early AND target = if(reason IS NULL, 'metrics', 'rejects'))
