SELECT DISTINCT circle, line, msisdn, event_date, denomination FROM recharges
