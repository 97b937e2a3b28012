SELECT lapsed.facility AS facility_id, min(lapsed.snapshot_date) AS first_date,
       max(lapsed.snapshot_date) AS last_date, count(*) AS reports,
       earlier.snapshot_date AS last_accredited_on, later.snapshot_date AS restored_on
FROM (SELECT * FROM daily_status WHERE NOT accredited) AS lapsed
ASOF LEFT JOIN (SELECT * FROM daily_status WHERE accredited) AS earlier
       ON earlier.facility = lapsed.facility AND lapsed.snapshot_date > earlier.snapshot_date
ASOF LEFT JOIN (SELECT * FROM daily_status WHERE accredited) AS later
       ON later.facility = lapsed.facility AND lapsed.snapshot_date < later.snapshot_date
GROUP BY ALL
