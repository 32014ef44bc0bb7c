WITH last_days AS (
    SELECT circle, msisdn, max(event_date) AS last_day
    FROM checked_events
    WHERE status = 'ok' AND feed <> 'decrement'
      AND event_date BETWEEN DATE '2014-10-01' AND DATE '2014-12-31'
    GROUP BY ALL
),
buyers AS (
    SELECT circle, denomination, last_day <= DATE '2014-12-01' AS has_left,
           (least(last_day, DATE '2014-12-01') - min(event_date))::INT AS duration
    FROM tenured_packs JOIN last_days USING (circle, msisdn)
    WHERE event_date BETWEEN DATE '2014-10-01' AND DATE '2014-12-01'
    GROUP BY circle, msisdn, denomination, last_day
),
steps AS (
    SELECT circle, denomination, day_no, count(*) AS at_risk,
           count(*) FILTER (duration = day_no AND has_left) AS leavers,
           count(*) FILTER (duration = day_no AND NOT has_left) AS censored
    FROM (SELECT DISTINCT circle, denomination, duration AS day_no FROM buyers)
    JOIN buyers USING (circle, denomination)
    WHERE duration >= day_no
    GROUP BY ALL
)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY circle, denomination ORDER BY day_no)
              AS survival
FROM steps
