WITH sent AS (
    SELECT facility, accredited_until,
           unnest(list_distinct([pair[1].valid_until FOR pair IN list_zip(accreditations, terms)
                                 IF pair[2].expiry IS NULL])) AS valid_until
    FROM valid_records
),
shaped AS (
    SELECT *, trim(valid_until, :spaces) AS text,
           CASE WHEN regexp_matches(text, '^(\d{4}-\d\d-\d\d|\d{8}$)') THEN 'prefix'
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN 'us_order'
                WHEN regexp_full_match(text, '\d{4}-\d\d?') THEN 'month' END AS shape,
           CASE shape WHEN 'prefix' THEN try_strptime(left(text, 10), ['%Y-%m-%d', '%Y%m%d'])
                      WHEN 'us_order' THEN try_strptime(text, '%m/%d/%Y')
                      WHEN 'month' THEN try_strptime(text, '%Y-%m') END::DATE AS day,
           CASE WHEN year(day) > 0 THEN day END AS suggested_date
    FROM sent
)
SELECT facility AS facility_id, valid_until, count(*) AS records, suggested_date,
       CASE WHEN suggested_date IS NOT NULL THEN shape END AS basis,
       count(*) FILTER (suggested_date >= DATE '2025-08-15'
                        AND (accredited_until >= DATE '2025-08-15') IS NOT TRUE) AS records_restored
FROM shaped
GROUP BY ALL
