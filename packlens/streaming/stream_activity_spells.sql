WITH days AS (
    SELECT circle, msisdn, event_date, count(*) AS records, sum(total_og) AS total_og,
           event_date - lag(event_date) OVER (PARTITION BY circle, msisdn ORDER BY event_date)
               AS gap
    FROM voice
    WHERE msisdn <> '0000000000'
    GROUP BY circle, msisdn, event_date
)
SELECT circle, msisdn, min(event_date) AS first_date, max(event_date) AS last_date,
       sum(records)::BIGINT AS records, sum(total_og) AS total_og
FROM (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY circle, msisdn ORDER BY event_date)
               AS spell
    FROM days
)
GROUP BY circle, msisdn, spell
