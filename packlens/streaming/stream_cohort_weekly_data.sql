SELECT circle, rchg_p, time_bucket(INTERVAL 7 DAY, event_date, DATE '2014-11-01') AS week_start,
       count(*) AS records, sum(data_mb) AS data_mb, max(data_use.data_mb) AS max_record_mb
FROM data_use JOIN cohort USING (circle, msisdn)
GROUP BY ALL
