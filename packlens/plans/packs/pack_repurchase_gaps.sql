SELECT circle, denomination,
       count(DISTINCT msisdn) AS buyers,
       count(DISTINCT msisdn) FILTER (gap IS NOT NULL) AS repeat_buyers,
       count(gap) AS gaps, avg(gap) AS mean_gap,
       quantile_cont(gap, 0.5) AS median_gap, quantile_cont(gap, 0.9) AS p90_gap
FROM (
    SELECT *, event_date - lag(event_date) OVER history AS gap
    FROM (SELECT DISTINCT circle, msisdn, denomination, event_date FROM tenured_packs)
    WINDOW history AS (PARTITION BY circle, msisdn, denomination ORDER BY event_date)
)
GROUP BY ALL
