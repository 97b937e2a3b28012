SELECT run AS run_ts,
       'ok' AS status,
       (SELECT count(*) FROM state_counts WHERE run_ts = run AND is_new) AS inserted_processed,
       (SELECT count(*) FROM state_rejects WHERE run_ts = run AND is_new) AS inserted_rejects,
       'staging/processed/run_ts=' || run || '/' AS csv_processed_prefix,
       'staging/rejected/run_ts=' || run || '/' AS csv_rejected_prefix
FROM (VALUES ('2025-08-10-12-00-00-000000'), ('2025-08-15-00-00-00-000000'),
             ('2025-08-15-01-00-00-000000')) AS calls (run)
