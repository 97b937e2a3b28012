SELECT * EXCLUDE (origin) FROM quarantine
