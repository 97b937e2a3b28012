SELECT (3 - grouping(expiry_month) - grouping(state_code) - grouping(body))::BIGINT AS level,
       expiry_month, state_code, body AS accreditation_body,
       count(*) AS accreditations, count(DISTINCT facility) AS facilities
FROM (SELECT *, date_trunc('month', expiry)::DATE AS expiry_month
      FROM (SELECT facility, state_code, unnest(terms, recursive := true) FROM latest))
WHERE expiry >= DATE '2025-08-15'
GROUP BY ROLLUP (expiry_month, state_code, body)
