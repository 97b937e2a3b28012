SELECT * EXCLUDE (about)
FROM measured
WHERE about.feed = 'typed' AND reject_reason IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY about.is_early = bool_or(about.is_early) OVER (PARTITION BY snapshot_date)
