SELECT facility AS facility_id, snapshot_date, lag(snapshot_date) OVER timeline AS previous_date,
       if(accredited, 'gained', 'lost') AS transition
FROM daily_status
WINDOW timeline AS (PARTITION BY facility ORDER BY snapshot_date)
QUALIFY accredited <> lag(accredited) OVER timeline
