SELECT circle, event_date, denomination, is_bonus,
       count(*) AS recharges, sum(denomination)::BIGINT AS amount
FROM recharges
GROUP BY ALL
