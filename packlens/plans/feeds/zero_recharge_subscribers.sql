SELECT circle,
       count(DISTINCT msisdn) FILTER (denomination = 0) AS zero_subscribers,
       count(*) FILTER (denomination = 0) AS zero_recharges,
       count(DISTINCT msisdn) AS subscribers
FROM (VALUES ('KL'), ('MP')) circles(circle) LEFT JOIN recharges USING (circle)
GROUP BY circle
