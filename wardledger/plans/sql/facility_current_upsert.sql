SELECT facility AS facility_id, name AS facility_name, state_code, employee_count, accredited_until,
       snapshot_date, min(snapshot_date) OVER (PARTITION BY facility) AS first_snapshot_date
FROM all_records
WHERE feed IN ('typed', 'resent') AND reason IS NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility
                           ORDER BY snapshot_date DESC, landed_at DESC, source_key DESC,
                                    line_no DESC, feed = 'resent' DESC) = 1
