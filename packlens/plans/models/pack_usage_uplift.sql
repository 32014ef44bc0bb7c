WITH monthly AS MATERIALIZED (
    SELECT circle, msisdn, event_month, sum(COLUMNS('_og$|^sms$')), sum(data_mb) AS data
    FROM usage_records
    GROUP BY ALL
),
compared AS MATERIALIZED (
    SELECT circle, msisdn,
           [coalesce(a.local_og, 0) - coalesce(b.local_og, 0),
            coalesce(a.std_og, 0) - coalesce(b.std_og, 0),
            coalesce(a.onnet_og, 0) - coalesce(b.onnet_og, 0),
            coalesce(a.isd_og, 0) - coalesce(b.isd_og, 0),
            coalesce(a.total_og, 0) - coalesce(b.total_og, 0),
            coalesce(a.sms, 0) - coalesce(b.sms, 0),
            coalesce(a.data, 0) - coalesce(b.data, 0),
            later.net_arpu - earlier.net_arpu] AS changes,
           [(bought.rchg_p IS NOT NULL)::INT,
            4 * (rank() OVER (PARTITION BY circle ORDER BY round(coalesce(b.total_og, 0), 6)) - 1)
                // count(*) OVER (PARTITION BY circle),
            4 * (rank() OVER (PARTITION BY circle ORDER BY round(coalesce(b.data, 0), 6)) - 1)
                // count(*) OVER (PARTITION BY circle)] AS stratum
    FROM tenured
    LEFT JOIN (FROM monthly WHERE event_month = '2014-10') b USING (circle, msisdn)
    LEFT JOIN (FROM monthly WHERE event_month = '2014-11') a USING (circle, msisdn)
    LEFT JOIN (FROM monthly_revenue WHERE event_month = '2014-10') earlier USING (circle, msisdn)
    LEFT JOIN (FROM monthly_revenue WHERE event_month = '2014-11') later USING (circle, msisdn)
    LEFT JOIN (FROM monthly_recharges WHERE event_month = '2014-10') bought USING (circle, msisdn)
),
buyers AS MATERIALIZED (
    SELECT circle, msisdn, denomination, min(event_month) = '2014-11' AS is_adopter
    FROM tenured_packs WHERE event_month IN ('2014-10', '2014-11')
    GROUP BY ALL
),
strata AS (
    SELECT circle, denomination, measure, stratum,
           count(change) FILTER (is_adopter) AS adopting,
           sum(change) FILTER (is_adopter) AS adopter_sum,
           count(change) FILTER (is_adopter IS NULL) AS others,
           avg(change) FILTER (is_adopter IS NULL) AS control_mean,
           adopting > 0 AND others > 0 AS is_matched
    FROM (
        SELECT *, unnest(changes) AS change,
               unnest((FROM kpi_names)[:7] || ['net_arpu']) AS measure
        FROM compared
    )
    JOIN (SELECT DISTINCT circle, denomination FROM buyers WHERE is_adopter) USING (circle)
    LEFT JOIN buyers USING (circle, msisdn, denomination)
    GROUP BY circle, denomination, measure, stratum
)
SELECT circle, denomination, measure, sum(adopting)::BIGINT AS adopters,
       coalesce(sum(adopting) FILTER (is_matched), 0)::BIGINT AS matched_adopters,
       coalesce(sum(others) FILTER (is_matched), 0)::BIGINT AS controls,
       sum(adopter_sum) FILTER (is_matched) / matched_adopters AS adopter_change,
       sum(adopting * control_mean) FILTER (is_matched) / matched_adopters AS control_change,
       adopter_change - control_change AS uplift
FROM strata
GROUP BY circle, denomination, measure
