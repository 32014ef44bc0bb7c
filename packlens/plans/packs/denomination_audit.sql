SELECT circle, denomination, is_bonus, is_mined <> is_bonus AS is_disputed,
       count(*) AS recharges, count(DISTINCT msisdn) AS buyers,
       count(*) / sum(count(*)) OVER (PARTITION BY circle) AS recharge_share,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM recharges
GROUP BY circle, denomination, is_bonus, is_mined
