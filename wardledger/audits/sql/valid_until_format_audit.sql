WITH elements AS (
    SELECT term.body, term.expiry IS NOT NULL AS by_tables, element.valid_until AS sent,
           (sent NOT LIKE '0000%' AND regexp_full_match(left(sent, 10), '\d{4}-\d\d-\d\d|\d{8}')
            AND try_cast(regexp_replace(left(sent, 10), '(\d{4})(\d\d)(\d\d)', '\1-\2-\3') AS DATE)
                IS NOT NULL) IS TRUE AS by_sweep
    FROM (SELECT unnest(accreditations) AS element, unnest(terms) AS term FROM records)
    WHERE element IS NOT NULL
)
SELECT body AS accreditation_body,
       regexp_replace(regexp_replace(sent, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS elements, count(*) FILTER (by_tables) AS strict_ok,
       count(*) FILTER (by_sweep) AS prefix_ok,
       count(*) FILTER (NOT by_tables AND NOT by_sweep) AS unreadable, min(sent) AS example
FROM elements
GROUP BY ALL
