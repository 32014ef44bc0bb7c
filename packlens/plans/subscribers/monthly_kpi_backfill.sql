SELECT circle, event_month, msisdn, rchg_p,
       coalesce(sum(local_og), 0) AS local_og, coalesce(sum(std_og), 0) AS std_og,
       coalesce(sum(onnet_og), 0) AS onnet_og, coalesce(sum(isd_og), 0) AS isd_og,
       coalesce(sum(total_og), 0) AS total_og, coalesce(sum(sms), 0) AS sms,
       coalesce(sum(data_mb), 0) AS data_mb,
       count(*) FILTER (NOT is_voice) > 0 AS has_data,
       non_bonus_rchg_amt, bonus_rchg_amt, n_bonus_rchg_cnt, bonus_rchg_cnt
FROM monthly_recharges
SEMI JOIN tenured USING (circle, msisdn)
LEFT JOIN usage_records USING (circle, msisdn, event_month)
WHERE bonus_rchg_cnt > 0
GROUP BY ALL
