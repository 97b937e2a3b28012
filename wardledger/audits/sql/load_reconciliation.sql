SELECT snapshot_date,
       count(*) AS input_rows,
       count(DISTINCT id) FILTER (reason IS NULL AND snapshot_date IS NOT NULL) AS curated_rows,
       count(snapshot_date) FILTER (reason IS NULL) - curated_rows AS duplicate_rows,
       count(full_load_reason) AS rejected_rows,
       input_rows - curated_rows - duplicate_rows - rejected_rows AS dropped_rows
FROM records
GROUP BY snapshot_date
