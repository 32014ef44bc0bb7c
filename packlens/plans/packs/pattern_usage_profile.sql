SELECT sets.circle, pattern, freq, count(msisdn) AS kpi_rows,
       avg(COLUMNS('_og$|^sms$|^data$|^bonus_rchg_amt$|^net_arpu$')),
       count(*) FILTER (pooled.net_arpu > 0) / nullif(count(msisdn), 0) AS positive_share
FROM frequent_sets sets
LEFT JOIN pooled
    ON sets.circle = pooled.circle AND list_has_all(string_split(rchg_p, '_')::BIGINT[], items)
GROUP BY ALL
