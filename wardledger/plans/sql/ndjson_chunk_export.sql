SELECT printf('batch/%s/facilities_%04d.jsonl', snapshot_date::VARCHAR, file_no) AS file_key,
       snapshot_date, count(*) AS records
FROM (SELECT snapshot_date, (row_number() OVER (PARTITION BY snapshot_date) + 99) // 100 AS file_no
      FROM facility_records
      WHERE snapshot_date IS NOT NULL)
GROUP BY ALL
