SELECT circle, msisdn, event_month, count(*) AS records, sum(COLUMNS('_og$|^sms$')),
       max(event_date) AS last_date
FROM voice
GROUP BY ALL
