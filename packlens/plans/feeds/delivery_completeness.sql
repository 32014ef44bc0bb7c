SELECT *,
       sum(records) OVER (PARTITION BY feed, circle, event_month ORDER BY days_after)
           / sum(records) OVER (PARTITION BY feed, circle, event_month) AS complete_share
FROM (
    SELECT feed, circle, strftime(event_date, '%Y-%m') AS event_month,
           greatest(file_date - last_day(event_date), 0)::INT AS days_after, count(*) AS records
    FROM checked_events
    WHERE status = 'ok'
    GROUP BY ALL
)
