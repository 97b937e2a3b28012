SELECT export,
       array_to_string([if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"',
                           coalesce(cell, '')) FOR cell IN cells], ',') AS record_text
FROM (SELECT 'processed' AS export,
             [state_name, state_code, facilities_currently_accredited::VARCHAR, snapshot_date,
              run_ts] AS cells
      FROM state_counts WHERE is_last_run AND is_new
      UNION ALL
      SELECT 'rejected', [facility_id, state_code, reject_reason, snapshot_date, run_ts]
      FROM state_rejects WHERE is_last_run AND is_new)
