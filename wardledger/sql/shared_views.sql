WITH RECURSIVE
-- The raw lines. DuckDB's JSON allows NaN and trailing commas, so those are ruled out by hand.
checked_lines AS (
    SELECT *,
           CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'),
                                        '(?i)nan|inf|,\s*[\]}]')
                THEN line_text END AS document
    FROM facility_lines
),
json_members AS (
    SELECT source_key, line_no, json_key, arg_max(json_value, member_no) AS json_value
    FROM (SELECT source_key, line_no,
                 unnest(json_keys(document)) AS json_key,
                 coalesce(unnest(json_extract(document, '$.*')), 'null') AS json_value,
                 generate_subscripts(json_keys(document), 1) AS member_no
          FROM checked_lines)
    GROUP BY ALL
),
json_lines AS (
    SELECT source_key, line_no, line_text, document IS NOT NULL AS is_object, fields
    FROM checked_lines
    LEFT JOIN (SELECT source_key, line_no,
                      map_from_entries(list((json_key, json_value))) AS fields
               FROM json_members GROUP BY ALL) USING (source_key, line_no)
),
bronze AS (
    SELECT fields['facility_id'] ->> '$' AS facility_id,
           fields['facility_name'] ->> '$' AS facility_name,
           {'address': fields['location'] ->> '$.address', 'city': fields['location'] ->> '$.city',
            'state': fields['location'] ->> '$.state', 'zip': fields['location'] ->> '$.zip'}
               AS location,
           try_cast(regexp_extract(fields['employee_count'] ->> '$', '^[+-]?\d+$') AS BIGINT)
               AS employee_count,
           CASE WHEN json_type(fields['services']) = 'ARRAY'
                THEN fields['services'] ->> '$[*]' END AS services,
           CASE WHEN json_type(fields['labs']) = 'ARRAY'
                THEN json_array_length(fields['labs'])::BIGINT END AS lab_count,
           CASE WHEN json_type(fields['accreditations']) = 'ARRAY'
                THEN [{'accreditation_body': (a ->> '$.accreditation_body'),
                       'accreditation_id': (a ->> '$.accreditation_id'),
                       'valid_until': (a ->> '$.valid_until')}
                      FOR a IN json_extract(fields['accreditations'], '$[*]')]
           END AS accreditations,
           [day FOR day IN [try_cast(regexp_extract(trim(fields['snapshot_date'] ->> '$', :spaces),
                                                    '^\d{4}-\d\d?-\d\d?$') AS DATE)]
                IF year(day) > 0][1] AS snapshot_date,
           source_key,
           line_no
    FROM json_lines
    WHERE is_object
),

-- The expiry sweep's view of the lines.
swept_lines AS (
    SELECT *,
           coalesce(nullif(split_part(source_key, '/', 2), ''), '2025-08-15') AS snapshot,
           fields['facility_id'] ->> '$' AS sent_id,
           CASE WHEN json_type(fields['facility_name']) = 'VARCHAR'
                THEN trim(fields['facility_name'] ->> '$', :spaces) END AS name,
           CASE json_type(fields['employee_count'])
                WHEN 'BOOLEAN' THEN (fields['employee_count']::VARCHAR = 'true')::BIGINT
                WHEN 'DOUBLE' THEN try_cast(trunc(fields['employee_count']::DOUBLE) AS BIGINT)
                ELSE try_cast(regexp_extract(trim(fields['employee_count'] ->> '$', :spaces),
                                             '^[+-]?\d+$') AS BIGINT)
           END AS staff,
           json_extract(fields['accreditations'], '$[*]') AS elements,
           CASE WHEN NOT is_object THEN 'json_decode_error'
                WHEN (upper(trim(sent_id, :spaces)) LIKE 'FAC%') IS NOT TRUE
                    THEN 'bad_facility_id_prefix'
                WHEN (name <> '') IS NOT TRUE THEN 'facility_name_blank_after_trim'
                WHEN (staff >= 0) IS NOT TRUE THEN 'employee_count_negative_or_invalid'
                WHEN (len(elements) > 0) IS NOT TRUE THEN 'accreditations_missing_or_empty'
           END AS reason
    FROM json_lines
    WHERE regexp_full_match(source_key, '(?s)batch/.*\.jsonl(\.gz)?') AND line_text <> ''
),
swept_elements AS (
    SELECT *,
           left(element ->> '$.valid_until', 10) AS head,
           CASE WHEN json_type(element, '$.valid_until') = 'VARCHAR' AND head NOT LIKE '0000%'
                 AND regexp_full_match(head, '\d{4}-\d\d-\d\d|\d{8}')
                THEN try_cast(regexp_replace(head, '(\d{4})(\d\d)(\d\d)', '\1-\2-\3') AS DATE)
           END AS expiry
    FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no
          FROM swept_lines WHERE reason IS NULL)
),
expiring AS (
    SELECT trim(sent_id, :spaces) AS facility_id,
           name AS facility_name,
           fields['location'] ->> '$.address' AS address,
           fields['location'] ->> '$.city' AS city,
           fields['location'] ->> '$.state' AS state,
           fields['location'] ->> '$.zip' AS zip,
           staff AS employee_count,
           element ->> '$.accreditation_body' AS accreditation_body,
           element ->> '$.accreditation_id' AS accreditation_id,
           expiry::VARCHAR AS valid_until,
           expiry - DATE '2025-08-15' AS days_until_expiry,
           '2025-08-15' AS run_date,
           snapshot AS snapshot_date,
           {'source_key': source_key, 'line_no': line_no, 'element_no': element_no} AS origin
    FROM swept_elements
    WHERE expiry - DATE '2025-08-15' BETWEEN 0 AND 180
),
quarantine AS (
    SELECT reason AS reject_reason,
           CASE WHEN NOT is_object THEN line_no END AS line_no,
           sent_id AS facility_id,
           NULL::VARCHAR AS accreditation_id,
           NULL::VARCHAR AS accreditation_body,
           NULL::VARCHAR AS raw_valid_until,
           source_key,
           snapshot AS snapshot_date,
           [swept_lines.line_no, 0] AS origin
    FROM swept_lines
    WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'invalid_or_missing_valid_until', NULL, trim(sent_id, :spaces),
           element ->> '$.accreditation_id', element ->> '$.accreditation_body',
           element ->> '$.valid_until', source_key, snapshot, [line_no, element_no]
    FROM swept_elements
    WHERE expiry IS NULL
),

-- The typed records of all three feeds, with their cleaned values and first failing rule.
all_records AS (
    SELECT *,
           trim(facility_id, :spaces) AS id,
           upper(id) AS facility,
           trim(facility_name, :spaces) AS name,
           upper(trim(location.state, :spaces)) AS state_code,
           coalesce(len(services), 0) AS service_count,
           [{'body': trim(a.accreditation_body, :spaces),
             'code': trim(a.accreditation_id, :spaces),
             'expiry': CASE WHEN trim(a.valid_until, :spaces) NOT LIKE '0000%'
                            THEN try_cast(regexp_extract(trim(a.valid_until, :spaces),
                                                         '^\d{4}-\d\d?-\d\d?$') AS DATE) END}
            FOR a IN accreditations] AS terms,
           terms[1].expiry AS first_expiry,
           list_max([term.expiry FOR term IN terms]) AS accredited_until,
           CASE WHEN facility NOT LIKE 'FAC%' THEN 'facility_id_does_not_start_with_FAC'
                WHEN (name <> '') IS NOT TRUE THEN 'facility_name_blank_after_trim'
                WHEN (employee_count >= 0) IS NOT TRUE THEN 'employee_count_negative_or_null'
           END AS full_load_reason,
           if(id IS NULL, 'facility_id_does_not_start_with_FAC', full_load_reason) AS reason,
           landed_at < TIMESTAMPTZ '2025-08-10 12:00:00+00' AS is_early
    FROM (SELECT 'typed' AS feed, * FROM facility_records
          UNION ALL BY NAME
          SELECT 'resent' AS feed, * FROM resent_records
          UNION ALL BY NAME
          SELECT 'raw' AS feed, * FROM bronze JOIN landed_files USING (source_key))
),
records AS (SELECT * FROM all_records WHERE feed = 'typed'),
valid_records AS (SELECT * FROM records WHERE reason IS NULL AND snapshot_date IS NOT NULL),
eligible AS (SELECT * FROM records JOIN state_names USING (state_code) WHERE reason IS NULL),
valid_terms AS (SELECT *, unnest(terms, recursive := true) FROM valid_records),
daily_reports AS (
    SELECT * FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY facility, snapshot_date
                               ORDER BY landed_at DESC, source_key DESC, line_no DESC) = 1
),
latest AS (
    SELECT * FROM daily_reports
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY facility)
),
daily_status AS (
    SELECT facility, snapshot_date,
           bool_or((accredited_until >= snapshot_date) IS TRUE) AS accredited
    FROM valid_records
    GROUP BY ALL
),

-- Records in the shape of curation's tables. `preference` orders duplicates.
measured AS (
    SELECT id AS facility_id, name AS facility_name, employee_count,
           service_count AS number_of_offered_services,
           first_expiry AS expiry_date_of_first_accreditation,
           reason AS reject_reason, snapshot_date,
           {'feed': feed, 'source_key': source_key, 'is_early': is_early,
            'full_load_reason': full_load_reason,
            'preference': rank() OVER (ORDER BY name, employee_count, service_count,
                                                first_expiry NULLS LAST)} AS about
    FROM all_records
),

-- What each run of the state report computes. `is_new` marks the rows that it appends.
runs (feed, sees_all, today, run_ts) AS (
    VALUES ('typed', false, DATE '2025-08-10', '2025-08-10-12-00-00-000000'),
           ('typed', true, DATE '2025-08-15', '2025-08-15-00-00-00-000000'),
           ('raw', false, DATE '2025-08-15', 'first wave'),
           ('raw', true, DATE '2025-08-15', 'second wave')
),
seen_by_runs AS (
    SELECT *, feed = 'typed' AND sees_all AS is_last_run
    FROM runs JOIN all_records USING (feed) LEFT JOIN state_names USING (state_code)
    WHERE sees_all OR is_early
),
state_counts AS (
    SELECT *, run_ts = min(run_ts) OVER (PARTITION BY feed, state_code, snapshot_date) AS is_new
    FROM (SELECT state_name, state_code,
                 count(DISTINCT facility) FILTER (accredited_until >= today)
                     AS facilities_currently_accredited,
                 snapshot_date::VARCHAR AS snapshot_date, run_ts, feed, is_last_run
          FROM seen_by_runs
          WHERE reason IS NULL AND state_name IS NOT NULL
          GROUP BY ALL)
),
state_rejects AS (
    SELECT *, run_ts = min(run_ts) OVER (PARTITION BY feed, facility_id, state_code, snapshot_date,
                                                      reject_reason) AS is_new
    FROM (SELECT DISTINCT state_name, state_code, id AS facility_id,
                 coalesce(reason, 'state_invalid') AS reject_reason,
                 snapshot_date::VARCHAR AS snapshot_date, run_ts, feed, is_last_run
          FROM seen_by_runs
          WHERE reason IS NOT NULL OR (state_code IS NOT NULL AND state_name IS NULL))
)
