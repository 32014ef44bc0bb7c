WITH amounts AS (
    SELECT circle, msisdn, event_date, kpi, amount
    FROM voice UNPIVOT (amount FOR kpi IN (local_og, std_og, onnet_og, isd_og, total_og, sms))
    UNION ALL
    SELECT circle, msisdn, event_date, 'data', data FROM data_use
    UNION ALL
    SELECT circle, msisdn, event_date, 'decrement', decrement FROM decrements
)
SELECT circle, msisdn, kpi,
       sum(IF(week_no = -3, amount, 0)) AS week_m3,
       sum(IF(week_no = -2, amount, 0)) AS week_m2,
       sum(IF(week_no = -1, amount, 0)) AS week_m1,
       sum(IF(week_no = 0, amount, 0)) AS week_0,
       sum(IF(week_no = 1, amount, 0)) AS week_p1,
       sum(IF(week_no = 2, amount, 0)) AS week_p2,
       sum(IF(week_no = 3, amount, 0)) AS week_p3
FROM (SELECT *, floor((event_date - DATE '2014-11-01') / 7) AS week_no FROM amounts)
SEMI JOIN cohort USING (circle, msisdn)
WHERE event_date BETWEEN DATE '2014-10-11' AND DATE '2014-11-28'
GROUP BY ALL
