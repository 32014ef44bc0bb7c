WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY circle, denomination) AS buyers FROM cohort_packs
)
SELECT circle, a.denomination AS pack_a, b.denomination AS pack_b,
       a.buyers AS buyers_a, b.buyers AS buyers_b, count(*) AS buyers_both,
       count(*) * any_value(baskets) / (a.buyers * b.buyers) AS lift,
       count(*) / (a.buyers + b.buyers - count(*)) AS jaccard
FROM counted a JOIN counted b USING (circle, msisdn) JOIN cohort_sizes USING (circle)
WHERE a.denomination < b.denomination
GROUP BY circle, pack_a, pack_b, a.buyers, b.buyers
