SELECT msisdn,
       string_agg(DISTINCT denomination, '_' ORDER BY denomination) AS mining_combo,
       string_agg(DISTINCT denomination, '_' ORDER BY denomination) FILTER (is_bonus) AS kpi_combo,
       kpi_combo IS NULL AS leaves_cohort,
       count(*) FILTER (NOT is_bonus) AS disputed_count,
       (sum(denomination) FILTER (NOT is_bonus))::BIGINT AS disputed_amount
FROM mined_packs
WHERE circle = 'KL'
GROUP BY msisdn
HAVING disputed_count > 0
