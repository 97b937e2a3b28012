WITH days AS (
    SELECT state_code, DATE '2025-06-01' + unnest(range(76))::INTEGER AS report_date
    FROM state_names
),
spans AS (
    SELECT facility, state_code, snapshot_date, accredited_until,
           lead(snapshot_date, 1, DATE '9999-12-31')
               OVER (PARTITION BY facility ORDER BY snapshot_date) AS superseded_on
    FROM daily_reports
)
SELECT days.state_code, report_date, count(facility) AS known_facilities,
       count(*) FILTER (accredited_until >= report_date) AS accredited_facilities,
       accredited_facilities - lag(accredited_facilities)
           OVER (PARTITION BY days.state_code ORDER BY report_date) AS net_change
FROM days
LEFT JOIN spans ON spans.state_code = days.state_code
               AND snapshot_date <= report_date AND report_date < superseded_on
GROUP BY days.state_code, report_date
