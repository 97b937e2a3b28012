-- The inventory without the stored sizes, which depend on the compressor.
SELECT source_key,
       if(landed_at < TIMESTAMPTZ '2025-08-10 12:00:00+00', 1, 2) AS first_listing,
       strlen(coalesce(content, '')) AS content_bytes,
       sha256(coalesce(content, '')) AS content_sha256
FROM landed_files
LEFT JOIN (SELECT source_key, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
           FROM facility_lines GROUP BY source_key) USING (source_key)
