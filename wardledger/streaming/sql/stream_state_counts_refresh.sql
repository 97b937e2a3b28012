SELECT state_name, state_code, facilities_currently_accredited, snapshot_date
FROM state_counts
WHERE is_last_run
