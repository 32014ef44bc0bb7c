WITH anchors AS (
    SELECT circle, msisdn, denomination, min(event_date) AS anchor
    FROM tenured_packs WHERE event_month = '2014-11' GROUP BY ALL
)
SELECT weeks.circle, denomination, week_no, count(DISTINCT weeks.msisdn) AS buyers,
       coalesce(sum(local_og), 0) / buyers AS local_og,
       coalesce(sum(std_og), 0) / buyers AS std_og,
       coalesce(sum(onnet_og), 0) / buyers AS onnet_og,
       coalesce(sum(isd_og), 0) / buyers AS isd_og,
       coalesce(sum(total_og), 0) / buyers AS total_og,
       coalesce(sum(sms), 0) / buyers AS sms,
       coalesce(sum(data_mb), 0) / buyers AS data_mb
FROM (SELECT *, unnest(range(-3, 4))::INT AS week_no FROM anchors) weeks
LEFT JOIN usage_records used
    ON weeks.circle = used.circle AND weeks.msisdn = used.msisdn
    AND floor((event_date - anchor) / 7) = week_no
GROUP BY weeks.circle, denomination, week_no
