SELECT circle, msisdn, event_date, file_date, decrement FROM decrements
