WITH curated AS (
    SELECT is_after, snapshot_date, facility_id,
           {'name': facility_name, 'staff': employee_count, 'services': number_of_offered_services,
            'expiry': expiry_date_of_first_accreditation} AS content
    FROM measured, (VALUES (false), (true)) AS sides (is_after)
    WHERE reject_reason IS NULL AND snapshot_date IS NOT NULL
      AND CASE about.feed
          WHEN 'resent' THEN is_after
          WHEN 'typed' THEN NOT (is_after AND about.source_key IN (SELECT source_key FROM resent_records))
          END
    QUALIFY row_number() OVER (PARTITION BY is_after, snapshot_date, facility_id
                               ORDER BY about.preference) = 1
)
SELECT snapshot_date, facility_id,
       CASE WHEN b.content IS NULL THEN 'insert' WHEN a.content IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       b.content.name AS old_facility_name, a.content.name AS new_facility_name,
       b.content.staff AS old_employee_count, a.content.staff AS new_employee_count,
       b.content.services AS old_number_of_offered_services,
       a.content.services AS new_number_of_offered_services,
       b.content.expiry AS old_expiry_date_of_first_accreditation,
       a.content.expiry AS new_expiry_date_of_first_accreditation
FROM (FROM curated WHERE NOT is_after) b
FULL JOIN (FROM curated WHERE is_after) a USING (snapshot_date, facility_id)
WHERE a.content IS DISTINCT FROM b.content
