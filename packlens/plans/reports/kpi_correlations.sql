WITH series AS (
    SELECT circle, row_id, kpi, clipped,
           rank() OVER (PARTITION BY circle, kpi ORDER BY round(value, 6))
               + (count(*) OVER (PARTITION BY circle, kpi, round(value, 6)) - 1) / 2 AS mean_rank
    FROM bounded_values
    WHERE has_revenue
)
SELECT circle, a.kpi AS kpi_a, b.kpi AS kpi_b, count(*) AS row_count,
       CASE WHEN min(a.clipped) < max(a.clipped) AND min(b.clipped) < max(b.clipped)
            THEN corr(a.clipped, b.clipped) END AS pearson,
       CASE WHEN min(a.mean_rank) < max(a.mean_rank) AND min(b.mean_rank) < max(b.mean_rank)
            THEN corr(a.mean_rank, b.mean_rank) END AS spearman
FROM series a JOIN series b USING (circle, row_id)
WHERE a.kpi < b.kpi
GROUP BY ALL
