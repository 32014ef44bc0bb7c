SELECT circle, msisdn, purchase_date, denomination, count(*) AS records, sum(data_mb) AS data_mb
FROM (
    SELECT DISTINCT circle, msisdn, event_date AS purchase_date, denomination
    FROM recharges WHERE is_bonus AND msisdn <> '0000000000'
)
JOIN data_use USING (circle, msisdn)
WHERE event_date - purchase_date BETWEEN 0 AND 2
GROUP BY ALL
