WITH RECURSIVE bought AS (
    SELECT DISTINCT circle, event_month, msisdn, denomination
    FROM tenured_packs
    WHERE event_month BETWEEN '2014-10' AND '2014-12'
),
monthly AS (
    SELECT circle, event_month, msisdn, list(denomination) AS basket FROM bought GROUP BY ALL
),
held(circle, event_month, msisdn, total, items) AS (
    SELECT circle, event_month, msisdn, count(*) OVER (PARTITION BY circle, event_month),
           []::BIGINT[]
    FROM monthly
    UNION ALL
    SELECT circle, event_month, msisdn, total, list_append(items, denomination)
    FROM held JOIN bought USING (circle, event_month, msisdn)
    WHERE items = [] OR denomination > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY circle, event_month, items, denomination) >= total
),
tracked AS (
    SELECT DISTINCT circle, items, unnest(['2014-10', '2014-11', '2014-12']) AS event_month
    FROM held WHERE items <> []
)
SELECT circle, array_to_string(items, '_') AS pattern, event_month,
       count(msisdn) AS baskets,
       count(*) FILTER (list_has_all(basket, items)) AS freq,
       freq / nullif(baskets, 0) AS support,
       freq > 0 AND 100 * freq >= baskets AS is_frequent
FROM tracked LEFT JOIN monthly USING (circle, event_month)
GROUP BY circle, items, event_month
