WITH RECURSIVE bought AS (SELECT DISTINCT circle, msisdn, denomination FROM mined_packs),
held(circle, msisdn, total, items) AS (
    SELECT circle, msisdn, count(*) OVER (PARTITION BY circle), []::BIGINT[]
    FROM bought
    GROUP BY circle, msisdn
    UNION ALL
    SELECT circle, msisdn, total, list_append(items, denomination)
    FROM held JOIN bought USING (circle, msisdn)
    WHERE items = [] OR denomination > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY circle, items, denomination) >= total
),
stored AS (
    SELECT circle, 'baskets' AS output_name FROM held WHERE items = []
    UNION ALL
    SELECT circle, 'patterns' FROM held WHERE items <> [] GROUP BY circle, items
    UNION ALL
    SELECT circle, unnest(['kpis', 'segments']) FROM pooled
    UNION ALL
    SELECT circle, 'combo_report' FROM ranked_combos WHERE size_rank <= 200
)
SELECT circle, output_name, count(stored.circle) AS row_count
FROM (
    SELECT circle,
           unnest(['baskets', 'patterns', 'kpis', 'combo_report', 'segments']) AS output_name
    FROM (VALUES ('KL'), ('MP')) circles(circle)
)
LEFT JOIN stored USING (circle, output_name)
GROUP BY ALL
