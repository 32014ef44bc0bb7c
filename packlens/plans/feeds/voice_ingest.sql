SELECT * EXCLUDE (event_month) FROM voice
