SELECT body AS accreditation_body, code AS accreditation_id, count(DISTINCT facility) AS facilities,
       min(facility) AS lowest_facility_id, max(facility) AS highest_facility_id,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date) FILTER (claimants > 1) AS overlap_days
FROM (SELECT *, count(DISTINCT facility) OVER (PARTITION BY body, code, snapshot_date) AS claimants
      FROM valid_terms WHERE body <> '' AND code <> '')
GROUP BY body, code
HAVING facilities > 1
