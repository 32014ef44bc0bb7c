SELECT coalesce(region, 'all') AS circle,
       coalesce(years::VARCHAR, 'all') AS tenure_years,
       coalesce(packs::VARCHAR, 'all') AS basket_size,
       count(*) AS size, count(DISTINCT subscriber) AS subscribers, avg(net_arpu) AS mean_net_arpu,
       count(*) FILTER (net_arpu > 0) / count(*) AS positive_share,
       sum(bonus_rchg_amt) / nullif(sum(bonus_rchg_amt + non_bonus_rchg_amt), 0)
           AS bonus_spend_share
FROM (
    SELECT circle AS region, aon // 365 AS years, len(string_split(rchg_p, '_')) AS packs,
           (circle, msisdn) AS subscriber, net_arpu, bonus_rchg_amt, non_bonus_rchg_amt
    FROM pooled
)
GROUP BY CUBE (region, years, packs)
HAVING count(*) > 0
