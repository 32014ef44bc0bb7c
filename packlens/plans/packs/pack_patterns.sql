WITH RECURSIVE bought AS (
    SELECT DISTINCT msisdn, denomination FROM mined_packs WHERE circle = 'KL'
),
held(msisdn, items) AS (
    SELECT DISTINCT msisdn, []::BIGINT[] FROM bought
    UNION ALL
    SELECT msisdn, list_append(items, denomination)
    FROM held JOIN bought USING (msisdn)
    WHERE items = [] OR denomination > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY items, denomination)
        >= (SELECT count(DISTINCT msisdn) FROM bought)
)
SELECT array_to_string(items, '_') AS pattern, len(items)::INT AS set_size, count(*) AS freq
FROM held
WHERE items <> []
GROUP BY items
