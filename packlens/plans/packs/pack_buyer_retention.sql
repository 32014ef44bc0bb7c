WITH starts AS (
    SELECT circle, msisdn, denomination, min(event_date) AS first_date,
           min(event_month) AS first_month,
           count(*) OVER (PARTITION BY circle, denomination, min(event_month)) AS starters
    FROM tenured_packs
    GROUP BY circle, msisdn, denomination
)
SELECT circle, denomination, first_month,
       date_diff('month', first_date, event_date)::INT AS months_later,
       starters, count(DISTINCT msisdn) AS buyers, buyers / starters AS retention
FROM starts JOIN tenured_packs USING (circle, msisdn, denomination)
GROUP BY circle, denomination, first_month, months_later, starters
