SELECT source_key, line_no, line_text, is_object IS TRUE AS has_record, facility_id, snapshot_date
FROM landed_files
LEFT JOIN json_lines USING (source_key)
LEFT JOIN bronze USING (source_key, line_no)
