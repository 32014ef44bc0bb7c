SELECT circle, rchg_p, kpi, count(value) AS value_count, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, avg(value) AS mean,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM kpi_values JOIN ranked_combos USING (circle, rchg_p)
WHERE size_rank <= 200
GROUP BY ALL
