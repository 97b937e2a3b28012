SELECT DISTINCT facility AS facility_id, body AS accreditation_body, code AS accreditation_id,
       expiry AS valid_until, expiry - DATE '2025-08-15' AS days_until_expiry
FROM valid_terms
WHERE days_until_expiry BETWEEN 0 AND 180
