WITH figures AS MATERIALIZED (
    SELECT circle, msisdn, (event_month || '-01')::DATE AS month, net_arpu,
           coalesce(string_split(rchg_p, '_'), []) AS packs
    FROM monthly_revenue LEFT JOIN monthly_recharges USING (circle, msisdn, event_month)
),
earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM figures),
compared AS (SELECT circle, month FROM figures INTERSECT SELECT circle, month FROM earlier)
SELECT circle, strftime(month, '%Y-%m') AS event_month,
       CASE WHEN earlier.net_arpu IS NULL THEN 'arrived'
            WHEN later.net_arpu IS NULL THEN 'left'
            WHEN earlier.packs = [] AND later.packs = [] THEN 'no_packs'
            WHEN earlier.packs = [] THEN 'started'
            WHEN later.packs = [] THEN 'stopped'
            WHEN earlier.packs = later.packs THEN 'same'
            WHEN list_has_all(later.packs, earlier.packs) THEN 'widened'
            WHEN list_has_all(earlier.packs, later.packs) THEN 'narrowed'
            ELSE 'switched' END AS movement,
       count(*) AS subscribers,
       coalesce(sum(earlier.net_arpu), 0) AS revenue_before,
       coalesce(sum(later.net_arpu), 0) AS revenue_after,
       revenue_after - revenue_before AS revenue_change
FROM earlier FULL JOIN figures later USING (circle, msisdn, month)
JOIN compared USING (circle, month)
GROUP BY 1, 2, 3
