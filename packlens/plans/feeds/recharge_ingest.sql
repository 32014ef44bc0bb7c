SELECT line_id, circle, msisdn, event_date, denomination, is_bonus FROM recharges
