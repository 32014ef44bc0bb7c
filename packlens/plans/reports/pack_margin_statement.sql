WITH spending AS (
    SELECT circle, msisdn, event_month, IF(is_bonus, denomination::VARCHAR, 'plain') AS product,
           sum(denomination) AS paid
    FROM recharges WHERE denomination > 0
    GROUP BY ALL
),
parts AS (
    SELECT circle, event_month, product, paid AS sold, 0 AS unmatched,
           net_arpu * paid / sum(paid) OVER (PARTITION BY circle, msisdn, event_month) AS part
    FROM spending JOIN monthly_revenue USING (circle, msisdn, event_month)
    UNION ALL
    SELECT circle, event_month, 'none', 0, 0, net_arpu
    FROM monthly_revenue ANTI JOIN spending USING (circle, msisdn, event_month)
    UNION ALL
    SELECT circle, event_month, product, 0, paid, NULL
    FROM spending ANTI JOIN monthly_revenue USING (circle, msisdn, event_month)
)
SELECT circle, event_month, product, count(part) AS subscribers, sum(sold)::BIGINT AS sales,
       sum(unmatched)::BIGINT AS unmatched_sales, coalesce(sum(part), 0) AS net_revenue,
       coalesce(sum(-part) FILTER (part < 0), 0) AS loss, net_revenue / nullif(sales, 0) AS margin
FROM parts
GROUP BY circle, event_month, product
