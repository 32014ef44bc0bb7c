SELECT rchg_p, file_date, count(*) AS subscribers,
       avg(gross_arpu) AS mean_gross_arpu, avg(net_arpu) AS mean_net_arpu,
       sum(net_arpu) / nullif(sum(gross_arpu), 0) AS net_to_gross,
       count(*) FILTER (net_arpu <= 0) AS non_positive
FROM (FROM arpu QUALIFY line_id = max(line_id) OVER (PARTITION BY msisdn, file_date))
JOIN cohort USING (circle, msisdn)
GROUP BY ALL
