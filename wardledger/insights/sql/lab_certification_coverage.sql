WITH certified AS (
    SELECT *,
           list_distinct([nullif(trim(item, :spaces), '') FOR item IN lab.certifications]) AS held
    FROM (SELECT facility, state_code, accredited_until, unnest(labs) AS lab FROM latest)
    WHERE lab IS NOT NULL
)
SELECT state_code, trim(lab.lab_name, :spaces) AS lab_name, certification, count(*) AS labs,
       count(DISTINCT facility) AS facilities,
       count(DISTINCT facility) FILTER ((accredited_until >= DATE '2025-08-15') IS NOT TRUE)
           AS unaccredited_facilities
FROM (SELECT *, unnest(if(len(held) > 0, held, [NULL])) AS certification FROM certified)
GROUP BY ALL
