SELECT circle, msisdn, event_date,
       sum(COLUMNS('_og$|^sms$|^data_mb$|^decrement$|_amt$')), sum(COLUMNS('_cnt$'))::BIGINT
FROM (
    SELECT circle, msisdn, event_date, local_og, std_og, onnet_og, isd_og, total_og, sms, data_mb,
           0 AS decrement, 0 AS non_bonus_rchg_amt, 0 AS bonus_rchg_amt,
           0 AS n_bonus_rchg_cnt, 0 AS bonus_rchg_cnt
    FROM usage_records
    UNION ALL
    SELECT circle, msisdn, event_date, 0, 0, 0, 0, 0, 0, 0, decrement, 0, 0, 0, 0 FROM decrements
    UNION ALL
    SELECT circle, msisdn, event_date, 0, 0, 0, 0, 0, 0, 0, 0, COLUMNS('_amt$|_cnt$')
    FROM recharge_measures
)
GROUP BY ALL
