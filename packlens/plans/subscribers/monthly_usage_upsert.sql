SELECT circle, msisdn, event_month, sum(COLUMNS('_og$|^sms$|^data_mb$')),
       count(*) FILTER (is_voice) AS voice_count, count(*) FILTER (NOT is_voice) AS data_count,
       max(file_date) AS last_file_date
FROM usage_records
GROUP BY ALL
