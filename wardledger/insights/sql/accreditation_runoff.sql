SELECT state_code, days_ahead, DATE '2025-08-15' + days_ahead::INTEGER AS on_date,
       count(*) FILTER (accredited_until - DATE '2025-08-15' >= days_ahead) AS still_accredited,
       count(*) FILTER (accredited_until - DATE '2025-08-15' = days_ahead) AS ending,
       still_accredited / nullif(count(*) FILTER (accredited_until >= DATE '2025-08-15'), 0)
           AS remaining_share
FROM (SELECT state_code, unnest(range(181)) AS days_ahead FROM state_names)
LEFT JOIN latest USING (state_code)
GROUP BY state_code, days_ahead
