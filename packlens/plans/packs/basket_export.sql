SELECT msisdn, string_agg(DISTINCT denomination, ',' ORDER BY denomination) AS basket,
       count(DISTINCT denomination)::INT AS pack_count
FROM mined_packs
WHERE circle = 'KL'
GROUP BY msisdn
