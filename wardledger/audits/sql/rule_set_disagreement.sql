SELECT snapshot_date,
       CASE WHEN full_load_reason IS NOT NULL THEN 'rejected'
            WHEN id IS NULL OR snapshot_date IS NULL THEN 'dropped'
            ELSE 'accepted' END AS curation_verdict,
       if(reason IS NULL AND len(accreditations) > 0, 'accepted', 'rejected') AS sweep_verdict,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN state_code IS NULL THEN 'dropped'
            WHEN state_name IS NULL THEN 'rejected'
            ELSE 'accepted' END AS state_verdict,
       count(*) AS records
FROM records LEFT JOIN state_names USING (state_code)
GROUP BY ALL
