WITH marked AS (
    SELECT *, to_json((name, state_code, employee_count, accredited_until))::VARCHAR AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER timeline AS changed,
           lead(snapshot_date) OVER timeline AS next_date
    FROM daily_reports
    WINDOW timeline AS (PARTITION BY facility ORDER BY snapshot_date)
)
SELECT facility AS facility_id, version, name AS facility_name, state_code, employee_count,
       accredited_until, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY snapshot_date) AS valid_to, count(*) AS reports
FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY facility ORDER BY snapshot_date)
                    AS version
      FROM marked)
GROUP BY ALL
