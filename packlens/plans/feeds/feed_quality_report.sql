SELECT feed, circle, file_date,
       count(*) AS records,
       count(*) FILTER (status = 'short') AS short_lines,
       count(*) FILTER (status = 'bad_date') AS bad_dates,
       count(*) FILTER (status = 'bad_number') AS bad_numbers,
       count(*) FILTER (status = 'ok') AS valid_records,
       count(*) FILTER (status = 'ok' AND msisdn = '0000000000') AS sentinel_keys,
       count(*) FILTER (status = 'ok' AND file_date - event_date > 1) AS late_records,
       (max(file_date - event_date) FILTER (status = 'ok'))::INT AS max_delay_days
FROM checked_events
GROUP BY ALL
