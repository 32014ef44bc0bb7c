SELECT feed, circle,
       CASE WHEN length(raw_msisdn) > 10 THEN 'long'
            WHEN length(raw_msisdn) = 10 THEN 'exact'
            ELSE 'short' END AS key_form,
       count(*) AS records,
       count(DISTINCT msisdn) AS distinct_keys,
       count(*) FILTER (raw_matches) AS matched_raw,
       count(*) FILTER (key_matches) AS matched_records,
       count(DISTINCT msisdn) FILTER (NOT key_matches) AS unmatched_keys
FROM (
    SELECT *,
           EXISTS (FROM master m WHERE m.circle = e.circle AND m.msisdn = e.raw_msisdn)
               AS raw_matches,
           EXISTS (FROM master m WHERE m.circle = e.circle AND m.msisdn = e.msisdn)
               AS key_matches
    FROM checked_events e
    WHERE status = 'ok'
)
GROUP BY ALL
