SELECT source_key, line_no, facility_id, snapshot_date, location.city, location.state, position,
       accreditations[position].accreditation_body AS accreditation_body,
       accreditations[position].accreditation_id AS accreditation_id,
       terms[position].expiry AS valid_until,
       CASE WHEN position IS NULL THEN 'none'
            WHEN valid_until IS NULL THEN 'unreadable'
            WHEN valid_until < DATE '2025-08-15' THEN 'expired'
            WHEN valid_until <= DATE '2026-02-11' THEN 'expiring'
            ELSE 'current' END AS status
FROM (SELECT *, unnest(if(len(terms) > 0, generate_series(1, len(terms)), [NULL])) AS position
      FROM records)
