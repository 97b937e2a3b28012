-- The job names its runs itself. Here they are called after the wave that starts them.
SELECT target, state_name, state_code, facility_id, reject_reason, facilities_currently_accredited,
       snapshot_date, run_ts
FROM (SELECT 'processed' AS target, * FROM state_counts
      UNION ALL BY NAME
      SELECT 'rejected' AS target, * FROM state_rejects)
WHERE feed = 'raw' AND is_new
