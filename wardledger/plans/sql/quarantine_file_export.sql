WITH written AS (
    SELECT *,
           snapshot_date || '/'
               || replace(replace(split_part(source_key, '/', -1), '.jsonl.gz', ''), '.jsonl', '')
               || '_rejects.jsonl' AS quarantine_key,
           CASE reject_reason
                WHEN 'json_decode_error'
                    THEN to_json(struct_pack(reject_reason, line_no, source_key, snapshot_date))
                WHEN 'invalid_or_missing_valid_until'
                    THEN to_json(struct_pack(reject_reason, facility_id, accreditation_id,
                                             accreditation_body, raw_valid_until, source_key,
                                             snapshot_date))
                ELSE to_json(struct_pack(reject_reason, facility_id, source_key, snapshot_date))
           END AS document
    FROM quarantine
)
SELECT quarantine_key,
       row_number() OVER (PARTITION BY quarantine_key ORDER BY source_key, origin) AS position,
       source_key, reject_reason, facility_id,
       array_to_string(json_keys(document), ',') AS field_names, document::VARCHAR AS json_text
FROM written
