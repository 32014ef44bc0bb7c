SELECT circle,
       IF(calls.event_date - bought.event_date <= 29, denomination::VARCHAR, 'none') AS pack,
       count(*) AS records, count(DISTINCT msisdn) AS subscribers, sum(COLUMNS('_og$|^sms$'))
FROM (FROM voice SEMI JOIN tenured USING (circle, msisdn)) calls
ASOF LEFT JOIN (
    SELECT circle, msisdn, event_date, max(denomination) AS denomination
    FROM tenured_packs GROUP BY ALL
) bought USING (circle, msisdn, event_date)
GROUP BY ALL
