WITH daily AS (
    SELECT facility, body, code, snapshot_date, max(expiry) AS term
    FROM valid_terms WHERE body <> '' AND code <> '' GROUP BY ALL
)
SELECT facility AS facility_id, body AS accreditation_body, code AS accreditation_id,
       later.snapshot_date, max(earlier.term) AS previous_valid_until, later.term AS valid_until,
       later.term - max(earlier.term) AS extension_days,
       later.snapshot_date - max(earlier.term) AS days_late
FROM daily AS later JOIN daily AS earlier USING (facility, body, code)
WHERE earlier.snapshot_date < later.snapshot_date
GROUP BY facility, body, code, later.snapshot_date, later.term
HAVING extension_days > 0
