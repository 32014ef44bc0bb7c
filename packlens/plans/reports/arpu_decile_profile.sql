SELECT circle, decile, count(*) AS size, min(net_arpu) AS min_net_arpu,
       max(net_arpu) AS max_net_arpu, sum(net_arpu) AS total_net_arpu,
       avg(total_og) AS total_og, avg(COLUMNS('^isd_og$|^sms$|^data$|_amt$'))
FROM (
    SELECT *, rank() OVER (PARTITION BY circle ORDER BY net_arpu) - 1 AS smaller,
           (1 + 10 * smaller // count(*) OVER (PARTITION BY circle))::INT AS decile
    FROM pooled
    WHERE net_arpu IS NOT NULL
)
GROUP BY ALL
