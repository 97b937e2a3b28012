SELECT count(*) AS processed_files,
       (SELECT count(*) FROM expiring) AS expiring,
       (SELECT count(*) FROM quarantine) AS rejected,
       coalesce(list_sort(list(DISTINCT coalesce(nullif(split_part(source_key, '/', 2), ''),
                                                 '2025-08-15'))), []) AS snapshots,
       (SELECT any_value('expiring_csv/run_date=2025-08-15/expiring_soon.csv') FROM expiring)
           AS csv_key,
       (SELECT any_value('expiring_parquet/run_date=2025-08-15/') FROM expiring) AS parquet_path
FROM landed_files
WHERE regexp_full_match(source_key, '(?s)batch/.*\.jsonl(\.gz)?')
