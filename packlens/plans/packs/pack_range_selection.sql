WITH RECURSIVE held AS MATERIALIZED (
    SELECT circle, msisdn, items, denomination
    FROM cohort JOIN cohort_packs USING (circle, msisdn)
    WHERE denomination > 0
),
turns(circle, picks) AS (
    SELECT circle, []::BIGINT[] FROM cohort_sizes
    UNION ALL
    SELECT circle, list_append(picks, denomination)
    FROM turns JOIN held USING (circle)
    WHERE NOT list_has_any(items, picks)
    GROUP BY circle, picks, denomination
    QUALIFY row_number() OVER (PARTITION BY circle ORDER BY count(*) DESC, denomination) = 1
),
reached AS (
    SELECT circle, denomination, len(picks)::INT AS pick_no, count(*) AS added,
           sum(net_arpu) AS revenue
    FROM turns JOIN held USING (circle)
    LEFT JOIN (FROM monthly_revenue WHERE event_month = '2014-11') USING (circle, msisdn)
    WHERE denomination = picks[-1] AND NOT list_has_any(items, array_pop_back(picks))
    GROUP BY ALL
)
SELECT circle, denomination, buyers, pick_no, coalesce(added, 0) AS new_buyers,
       coalesce(revenue, 0) AS new_revenue,
       sum(added) OVER (PARTITION BY circle ORDER BY pick_no NULLS FIRST) / baskets AS reach_share
FROM (SELECT circle, denomination, count(*) AS buyers FROM held GROUP BY ALL)
LEFT JOIN reached USING (circle, denomination)
JOIN cohort_sizes USING (circle)
