-- Every run is worked out in full, and each key is then taken from the first run that has it.
WITH calls AS (
    SELECT DISTINCT notice_id, sent_at, make_timestamp(epoch_us(sent_at)) AS in_utc
    FROM arrival_notices
    WHERE records IS NULL OR records[1].source_key LIKE 'batch/%.jsonl'
),
seen AS (
    SELECT notice_id, in_utc, state_name, state_code, id, facility, reason, accredited_until,
           snapshot_date::VARCHAR AS snapshot_date
    FROM all_records
    JOIN calls ON landed_at <= sent_at
    LEFT JOIN state_names USING (state_code)
    WHERE feed = 'raw'
),
computed AS (
    SELECT 'processed' AS target, state_name, state_code, snapshot_date, notice_id, in_utc,
           count(DISTINCT facility) FILTER (accredited_until >= in_utc::DATE)
               AS facilities_currently_accredited
    FROM seen
    WHERE reason IS NULL AND state_name IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT DISTINCT 'rejected' AS target, state_name, state_code, snapshot_date, notice_id, in_utc,
           id AS facility_id, coalesce(reason, 'state_invalid') AS reject_reason
    FROM seen
    WHERE reason IS NOT NULL OR (state_code IS NOT NULL AND state_name IS NULL)
)
SELECT target, state_name, state_code, facility_id, reject_reason, facilities_currently_accredited,
       snapshot_date, notice_id, strftime(in_utc, '%Y-%m-%d-%H-%M-%S-notice') || notice_id AS run_ts
FROM computed
QUALIFY row_number() OVER (PARTITION BY state_code, snapshot_date, facility_id, reject_reason
                           ORDER BY in_utc, notice_id) = 1
