WITH rejected AS (
    SELECT facility AS facility_id, snapshot_date, reason AS reject_reason,
           count(*) AS rejected_records
    FROM records
    WHERE facility LIKE 'FAC%' AND snapshot_date IS NOT NULL AND reason IS NOT NULL
    GROUP BY ALL
)
SELECT rejected.*, good.snapshot_date AS resolved_on,
       coalesce(good.snapshot_date, DATE '2025-08-15') - rejected.snapshot_date AS days_open
FROM rejected
ASOF LEFT JOIN daily_status AS good
       ON good.facility = rejected.facility_id AND rejected.snapshot_date <= good.snapshot_date
