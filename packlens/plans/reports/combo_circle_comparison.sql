WITH combos AS (
    SELECT circle, rchg_p, size_rank, size, avg(COLUMNS('^total_og$|^data$|^net_arpu$'))
    FROM pooled JOIN ranked_combos USING (circle, rchg_p)
    GROUP BY ALL
)
SELECT rchg_p,
       kl.size_rank AS kl_rank, coalesce(kl.size, 0) AS kl_size,
       kl.total_og AS kl_total_og, kl.data AS kl_data, kl.net_arpu AS kl_net_arpu,
       mp.size_rank AS mp_rank, coalesce(mp.size, 0) AS mp_size,
       mp.total_og AS mp_total_og, mp.data AS mp_data, mp.net_arpu AS mp_net_arpu
FROM (FROM combos WHERE circle = 'KL') kl
FULL JOIN (FROM combos WHERE circle = 'MP') mp USING (rchg_p)
WHERE kl.size_rank <= 200 OR mp.size_rank <= 200
