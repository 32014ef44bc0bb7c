SELECT *, row_number() OVER ranking::INT AS loss_rank,
       sum(loss) OVER ranking / sum(loss) OVER (PARTITION BY circle) AS cumulative_share
FROM (
    SELECT circle, rchg_p, count(*) AS size, count(*) FILTER (net < 0) AS losing_rows,
           (-sum(net) FILTER (net < 0))::DECIMAL(18, 2) AS loss,
           sum(net)::DECIMAL(18, 2) AS net_total
    FROM (SELECT *, net_arpu::VARCHAR::DECIMAL(18, 2) AS net FROM pooled)
    GROUP BY ALL
)
WHERE losing_rows > 0
WINDOW ranking AS (PARTITION BY circle ORDER BY loss DESC, rchg_p)
