WITH placed AS (
    SELECT facility, location.state AS state, state_code, state_name,
           nullif(regexp_extract(trim(location.zip, :spaces), '^\d{5}'), '') AS zip
    FROM records LEFT JOIN state_names USING (state_code)
    WHERE reason IS NULL
),
winners AS (
    SELECT zip, state_code AS by_zip
    FROM placed
    WHERE state_name IS NOT NULL
    GROUP BY zip, state_code
    QUALIFY row_number() OVER (PARTITION BY zip
                               ORDER BY count(DISTINCT facility) DESC, state_code) = 1
),
spelled_out AS (SELECT upper(state_name) AS spelling, state_code AS by_name FROM state_names)
SELECT facility AS facility_id, state, zip, count(*) AS records,
       coalesce(by_name, by_zip) AS suggested_state,
       CASE WHEN by_name IS NOT NULL THEN 'name' WHEN by_zip IS NOT NULL THEN 'zip' END AS basis
FROM placed LEFT JOIN winners USING (zip) LEFT JOIN spelled_out ON spelling = state_code
WHERE state_name IS NULL
GROUP BY ALL
