SELECT circle, msisdn, event_date, file_date, data_mb FROM data_use
