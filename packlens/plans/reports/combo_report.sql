SELECT rchg_p, size, avg(COLUMNS('_og$|^sms$')), avg(data) AS data_in_mb,
       avg(COLUMNS('_amt$|^bonus_rchg_cnt$')),
       avg(net_arpu) FILTER (net_arpu > 0) AS net_arpu_pos_subs,
       avg(net_arpu) FILTER (net_arpu <= 0) AS net_arpu_neg_subs,
       count(*) FILTER (net_arpu > 0) / size AS ratio_pos_net_arpu_subs,
       avg(net_arpu) AS net_arpu, avg(aon) AS aon, size_rank
FROM pooled JOIN ranked_combos USING (circle, rchg_p)
WHERE circle = 'KL' AND size_rank <= 200
GROUP BY rchg_p, size, size_rank
