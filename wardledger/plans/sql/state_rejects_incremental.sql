SELECT * EXCLUDE (feed, is_last_run, is_new) FROM state_rejects WHERE feed = 'typed' AND is_new
