WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY folder) AS folder_objects
    FROM (SELECT source_key, line_no, regexp_extract(source_key, '(?s)^(.*)/', 1) AS folder
          FROM json_lines WHERE is_object)
),
members AS (
    SELECT *,
           CASE WHEN json_type(json_value) = 'VARCHAR' THEN 'string'
                WHEN json_type(json_value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(json_type(json_value)) END AS found,
           CASE WHEN json_key IN ('facility_id', 'facility_name', 'snapshot_date') THEN 'string'
                WHEN json_key = 'employee_count' THEN 'number'
                WHEN json_key = 'location' THEN 'object'
                WHEN json_key IN ('services', 'labs', 'accreditations') THEN 'array' END AS expected
    FROM json_members JOIN objects USING (source_key, line_no)
)
SELECT folder, json_key, found AS json_type, count(*) AS occurrences,
       count(*) / max(folder_objects) AS share,
       CASE WHEN expected IS NULL THEN 'unknown_key'
            WHEN found IN (expected, 'null') THEN 'ok'
            ELSE 'wrong_type' END AS finding
FROM members
GROUP BY ALL
