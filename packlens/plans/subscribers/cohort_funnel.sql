WITH reached AS (
    SELECT circle,
           CASE WHEN NOT bought_pack THEN 1
                WHEN (circle, msisdn) NOT IN (SELECT (circle, msisdn) FROM master) THEN 2
                WHEN (circle, msisdn) NOT IN (SELECT (circle, msisdn) FROM tenured) THEN 3
                WHEN (circle, msisdn) NOT IN (SELECT (circle, msisdn) FROM november_data) THEN 4
                WHEN (circle, msisdn) NOT IN (SELECT (circle, msisdn) FROM november_voice) THEN 5
                ELSE 6 END AS step
    FROM (
        SELECT circle, msisdn, bool_or(is_bonus) AS bought_pack
        FROM recharges WHERE month(event_date) = 11 GROUP BY ALL
    )
)
SELECT circle,
       count(step) AS rechargers,
       count(*) FILTER (step >= 2) AS bonus_buyers,
       count(*) FILTER (step >= 3) AS in_master,
       count(*) FILTER (step >= 4) AS tenured,
       count(*) FILTER (step >= 5) AS with_data,
       count(*) FILTER (step >= 6) AS with_voice
FROM (VALUES ('KL'), ('MP')) circles(circle) LEFT JOIN reached USING (circle)
GROUP BY circle
