SELECT * EXCLUDE (about) REPLACE (about.full_load_reason AS reject_reason)
FROM measured
WHERE about.feed = 'typed' AND about.full_load_reason IS NOT NULL
