SELECT DISTINCT facility AS facility_id, snapshot_date, source_key, line_no, employee_count,
       usual_count, reports
FROM valid_records
JOIN (SELECT facility, quantile_disc(employee_count, 0.5) AS usual_count, count(*) AS reports
      FROM daily_reports GROUP BY facility) USING (facility)
WHERE reports >= 3 AND greatest(employee_count, usual_count)::HUGEINT
                       > 5 * greatest(least(employee_count, usual_count), 1)::HUGEINT
