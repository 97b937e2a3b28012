SELECT * EXCLUDE (reject_reason, about)
FROM (SELECT * FROM measured
      WHERE about.feed = 'typed' AND reject_reason IS NULL AND snapshot_date IS NOT NULL
      QUALIFY about.is_early = bool_or(about.is_early) OVER (PARTITION BY snapshot_date))
QUALIFY row_number() OVER (PARTITION BY snapshot_date, facility_id ORDER BY about.preference) = 1
