WITH sold AS (
    SELECT circle, denomination, event_date, count(DISTINCT msisdn) AS n
    FROM recharges WHERE is_bonus AND msisdn <> '0000000000'
    GROUP BY ALL
),
splits AS (
    SELECT DISTINCT circle, event_date AS shift_date FROM sold
    QUALIFY event_date > min(event_date) OVER (PARTITION BY circle)
),
cells AS (
    SELECT circle, denomination, shift_date,
           sum(IF(event_date < shift_date, n, 0)) AS a, sum(n) - a AS b,
           sum(a) OVER same_split - a AS c, sum(b) OVER same_split - b AS d
    FROM sold JOIN splits USING (circle)
    GROUP BY circle, denomination, shift_date
    WINDOW same_split AS (PARTITION BY circle, shift_date)
),
scored AS (
    SELECT *, 2 * list_sum([
               IF(cell[1] > 0, cell[1] * ln(cell[1] * (a + b + c + d) / cell[2]), 0)
               FOR cell IN [[a, (a + b) * (a + c)], [b, (a + b) * (b + d)],
                            [c, (c + d) * (a + c)], [d, (c + d) * (b + d)]]
           ]) AS score
    FROM cells
),
best AS (FROM scored QUALIFY score >= max(score) OVER (PARTITION BY circle, denomination) - 1e-6)
SELECT circle, denomination, (a + b)::BIGINT AS purchases, shift_date, score,
       a / (a + c) AS share_before, b / (b + d) AS share_after
FROM best
QUALIFY shift_date = min(shift_date) OVER (PARTITION BY circle, denomination)
