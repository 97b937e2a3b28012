WITH ids AS (
    SELECT facility_id AS raw_id, count(*) AS records,
           nullif(regexp_extract(id, '^[Ff][Aa][Cc][-_ ]?([0-9]+)$', 1), '') AS digits
    FROM records WHERE facility_id IS NOT NULL GROUP BY ALL
)
SELECT raw_id,
       'FAC' || if(length(ltrim(digits, '0')) > 5, ltrim(digits, '0'), right('0000' || digits, 5))
           AS canonical_id,
       records, nullif(count(digits) OVER (PARTITION BY canonical_id), 0) AS spellings
FROM ids
