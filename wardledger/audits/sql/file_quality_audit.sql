WITH line_counts AS (
    SELECT source_key, count(*) AS line_count, count(*) FILTER (line_text = '') AS empty_lines
    FROM facility_lines GROUP BY ALL
),
record_counts AS (
    SELECT source_key, count(*) FILTER (NOT is_object) AS malformed_lines,
           count(reason) FILTER (is_object) AS rejected_records,
           count(*) FILTER (reason IS NULL) AS accepted_records
    FROM swept_lines GROUP BY ALL
),
element_counts AS (
    SELECT source_key, count(*) FILTER (expiry IS NULL) AS rejected_elements,
           count(*) FILTER (expiry - DATE '2025-08-15' BETWEEN 0 AND 180) AS expiring
    FROM swept_elements GROUP BY ALL
)
SELECT source_key, regexp_full_match(source_key, '(?s)batch/.*\.jsonl(\.gz)?') AS swept,
       coalesce(COLUMNS(* EXCLUDE (source_key, size_bytes, landed_at)), 0)
FROM landed_files
LEFT JOIN line_counts USING (source_key)
LEFT JOIN record_counts USING (source_key)
LEFT JOIN element_counts USING (source_key)
