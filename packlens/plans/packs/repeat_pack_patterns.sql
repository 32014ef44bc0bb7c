WITH RECURSIVE bought AS (
    SELECT msisdn, [denomination, row_number() OVER (PARTITION BY msisdn, denomination)] AS item
    FROM mined_packs
    WHERE circle = 'KL'
),
held(msisdn, items) AS (
    SELECT DISTINCT msisdn, []::BIGINT[][] FROM bought
    UNION ALL
    SELECT msisdn, list_append(items, item)
    FROM held JOIN bought USING (msisdn)
    WHERE items = [] OR item > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY items, item)
        >= (SELECT count(DISTINCT msisdn) FROM bought)
)
SELECT array_to_string([item[1] || '_' || item[2] FOR item IN items], ',') AS pattern,
       len(items)::INT AS set_size, count(*) AS freq
FROM held
WHERE items <> []
GROUP BY items
