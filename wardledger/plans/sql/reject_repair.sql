SELECT bad.source_key, bad.line_no, bad.facility AS facility_id, bad.snapshot_date,
       if(bad.name <> '', bad.name, donor.name) AS facility_name,
       if(bad.employee_count >= 0, bad.employee_count, donor.employee_count) AS employee_count,
       donor.snapshot_date AS donor_snapshot_date,
       donor.facility IS NOT NULL AS repaired
FROM records AS bad
LEFT JOIN daily_reports AS donor
       ON donor.facility = bad.facility AND donor.snapshot_date <= bad.snapshot_date
WHERE bad.facility LIKE 'FAC%' AND bad.snapshot_date IS NOT NULL AND bad.reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bad.source_key, bad.line_no
                           ORDER BY donor.snapshot_date DESC) = 1
