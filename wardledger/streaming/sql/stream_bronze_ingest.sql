SELECT source_key, line_no, if(is_object, 'records', 'quarantine') AS target, facility_id,
       location.state, employee_count, snapshot_date, len(accreditations) AS accreditation_count
FROM json_lines LEFT JOIN bronze USING (source_key, line_no)
WHERE line_text <> ''
