SELECT * EXCLUDE (row_id)
FROM (SELECT row_id, circle, msisdn, rchg_p, kpi, scaled FROM bounded_values)
PIVOT (max(scaled) FOR kpi IN (
    'local_og', 'std_og', 'onnet_og', 'isd_og', 'total_og', 'sms', 'data',
    'non_bonus_rchg_amt', 'bonus_rchg_amt', 'n_bonus_rchg_cnt', 'bonus_rchg_cnt', 'net_arpu', 'aon'
))
