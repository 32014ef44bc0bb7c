WITH own AS (
    SELECT * FROM master WHERE circle = 'KL'
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY aon DESC, net_arpu DESC NULLS LAST) = 1
),
delivered AS (
    SELECT * FROM arpu
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY file_date DESC, line_id DESC) = 1
)
SELECT msisdn, gross_arpu,
       coalesce(delivered.net_arpu, own.net_arpu) AS net_arpu,
       coalesce(delivered.aon, own.aon) AS aon,
       file_date AS as_of,
       CASE WHEN own.aon IS NULL THEN 'inserted' WHEN line_id IS NULL THEN 'kept' ELSE 'updated' END
           AS action
FROM own FULL JOIN delivered USING (msisdn)
