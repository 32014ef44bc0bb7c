SELECT msisdn, list_sort(list(denomination)) AS denominations, count(*) AS purchases
FROM mined_packs
WHERE circle = 'KL'
GROUP BY msisdn
