SELECT * EXCLUDE (origin) FROM expiring
