SELECT *,
       (sum(credited - debited) OVER (PARTITION BY msisdn ORDER BY event_date))::DECIMAL(18, 2)
           AS running_net
FROM (
    SELECT msisdn, event_date,
           sum(credit)::DECIMAL(18, 2) AS credited, sum(debit)::DECIMAL(18, 2) AS debited
    FROM (
        SELECT msisdn, event_date, denomination AS credit, 0 AS debit
        FROM recharges WHERE circle = 'MP' AND NOT is_bonus
        UNION ALL
        SELECT msisdn, event_date, 0, decrement::VARCHAR::DECIMAL(18, 2) FROM decrements
    )
    WHERE msisdn <> '0000000000'
    GROUP BY ALL
)
