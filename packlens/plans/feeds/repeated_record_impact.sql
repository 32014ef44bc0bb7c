SELECT feed, circle, strftime(event_date, '%Y-%m') AS event_month,
       count(*) AS records, count(*) FILTER (copy_no > 1) AS repeats,
       sum(figure) AS total, sum(IF(copy_no > 1, figure, 0)) AS repeated_total,
       repeated_total / nullif(total, 0) AS repeated_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, circle, line) AS copy_no
    FROM checked_events
    WHERE status = 'ok'
)
GROUP BY feed, circle, event_month
