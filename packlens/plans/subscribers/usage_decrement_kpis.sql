SELECT DISTINCT msisdn, rchg_p, local_og, std_og, onnet_og, isd_og, total_og, sms, data, decrement
FROM kpi_rows
JOIN (
    SELECT circle, msisdn, sum(decrement) AS decrement
    FROM decrements WHERE month(event_date) = 11 GROUP BY ALL
) USING (circle, msisdn)
