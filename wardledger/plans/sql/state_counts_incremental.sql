SELECT * EXCLUDE (feed, is_last_run, is_new) FROM state_counts WHERE feed = 'typed' AND is_new
