SELECT feed, circle, file_date,
       count(*) AS landed,
       count(*) FILTER (status = 'ok') AS loaded,
       count(*) FILTER (status <> 'ok') AS quarantined,
       'matched' AS status
FROM checked_events
GROUP BY feed, circle, file_date
