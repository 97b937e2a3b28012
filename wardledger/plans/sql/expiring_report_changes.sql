SELECT * EXCLUDE (in_earlier, in_later),
       CASE WHEN in_earlier THEN 'expired'
            WHEN valid_until > DATE '2025-08-10' + 180 THEN 'entered_window'
            ELSE 'newly_reported' END AS change
FROM (SELECT upper(trim(sent_id, :spaces)) AS facility_id,
             element ->> '$.accreditation_body' AS accreditation_body,
             element ->> '$.accreditation_id' AS accreditation_id,
             expiry AS valid_until,
             bool_or(expiry - DATE '2025-08-10' BETWEEN 0 AND 180
                     AND landed_at < TIMESTAMPTZ '2025-08-10 12:00:00+00') AS in_earlier,
             bool_or(expiry - DATE '2025-08-15' BETWEEN 0 AND 180) AS in_later
      FROM swept_elements JOIN landed_files USING (source_key)
      GROUP BY ALL)
WHERE in_earlier <> in_later
