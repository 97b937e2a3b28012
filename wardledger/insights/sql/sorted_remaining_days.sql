SELECT snapshot_date, body AS accreditation_body, list_sort(list(expiry - snapshot_date)) AS days
FROM valid_terms
WHERE expiry IS NOT NULL
GROUP BY ALL
