SELECT run_ts, export, 'production/' || export || '/run_ts=' || run_ts || '/' AS production_prefix,
       count(*) AS row_count, count(DISTINCT snapshot_date) AS snapshots
FROM (SELECT 'processed' AS export, * FROM state_counts
      UNION ALL BY NAME
      SELECT 'rejected' AS export, * FROM state_rejects)
WHERE feed = 'typed' AND is_new
GROUP BY ALL
