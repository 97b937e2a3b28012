SELECT state_code, city, service, count(*) AS providers,
       count(*) FILTER (accredited_until >= DATE '2025-08-15') AS accredited_now,
       count(*) FILTER (accredited_until > DATE '2026-02-11') AS accredited_later,
       accredited_now > 0 AND accredited_later = 0 AS at_risk
FROM (SELECT DISTINCT facility, state_code, upper(trim(location.city, :spaces)) AS city,
             lower(trim(unnest(services), :spaces)) AS service, accredited_until
      FROM latest JOIN state_names USING (state_code))
WHERE city <> '' AND service <> ''
GROUP BY state_code, city, service
