SELECT *,
       CASE WHEN expiry BETWEEN '2025-06-01' AND '2025-07-15' THEN 'train'
            WHEN expiry BETWEEN '2025-07-16' AND '2025-07-31' THEN 'test'
            WHEN expiry BETWEEN '2025-08-15' AND '2026-02-11' THEN 'upcoming' END AS split,
       CASE WHEN split <> 'upcoming'
            THEN expiry = max(expiry) OVER (PARTITION BY facility, body, code) END AS lapsed
FROM (SELECT DISTINCT facility, body, code, expiry FROM valid_terms)
WHERE body <> '' AND code <> ''
QUALIFY split IS NOT NULL
