WITH packs AS (
    SELECT DISTINCT circle, unnest(string_split(rchg_p, '_')::BIGINT[]) AS denomination FROM pooled
)
SELECT circle, denomination, kpi,
       count(value) FILTER (is_buyer) AS buyer_count,
       count(value) FILTER (NOT is_buyer) AS other_count,
       avg(value) FILTER (is_buyer) AS buyer_mean,
       avg(value) FILTER (NOT is_buyer) AS other_mean
FROM (
    SELECT *, contains('_' || rchg_p || '_', '_' || denomination || '_') AS is_buyer
    FROM packs JOIN kpi_values USING (circle)
)
GROUP BY ALL
