SELECT line_id, msisdn, event_date, denomination,
       row_number() OVER (PARTITION BY msisdn, denomination ORDER BY event_date, line_id)::INT
           AS purchase_no,
       denomination || '_' || purchase_no AS item
FROM mined_packs
WHERE circle = 'KL'
