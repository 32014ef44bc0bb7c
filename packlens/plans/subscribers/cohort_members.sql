SELECT circle, msisdn, max(aon) AS aon,
       min(event_date) AS first_bonus_date, max(event_date) AS last_bonus_date
FROM tenured_packs JOIN master USING (circle, msisdn)
WHERE month(event_date) = 11
GROUP BY ALL
