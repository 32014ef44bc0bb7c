SELECT kpi, unnest(range(101))::INT AS pct, unnest(percentiles) AS kpi_value, value_count
FROM (
    SELECT kpi, count(value) AS value_count,
           quantile_cont(value, [pct / 100 FOR pct IN range(101)]) AS percentiles
    FROM (SELECT unnest(names) AS kpi FROM kpi_names) LEFT JOIN kpi_values USING (kpi)
    GROUP BY kpi
)
