SELECT circle, msisdn,
       count(*) AS master_rows,
       count(DISTINCT (net_arpu, aon)) AS versions,
       count(*) FILTER (aon >= 120) AS tenured_rows,
       min(aon) AS min_aon, max(aon) AS max_aon,
       min(net_arpu) AS min_net_arpu, max(net_arpu) AS max_net_arpu
FROM master
GROUP BY ALL
HAVING count(*) > 1
