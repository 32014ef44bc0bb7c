WITH november AS (
    SELECT *, file_date > DATE '2014-12-01' AS is_late
    FROM checked_events
    WHERE status = 'ok' AND feed <> 'decrement' AND month(event_date) = 11
),
by_arrival AS (
    SELECT circle, msisdn,
           count(*) FILTER (is_late) AS late_records,
           coalesce(sum(figure) FILTER (feed = 'voice' AND NOT is_late), 0) AS early_total_og,
           sum(figure) FILTER (feed = 'data' AND NOT is_late) AS early_data
    FROM november
    GROUP BY ALL
),
early_combos AS (
    SELECT circle, msisdn,
           string_agg(DISTINCT denomination, '_' ORDER BY denomination) AS early_combo
    FROM tenured_packs
    WHERE month(event_date) = 11 AND file_date <= DATE '2014-12-01'
    GROUP BY ALL
)
SELECT DISTINCT circle, msisdn,
       IF(early_combo IS NULL OR early_data IS NULL, 'inserted', 'updated') AS action,
       late_records,
       IF(action = 'updated', early_combo, NULL) AS old_rchg_p, rchg_p AS new_rchg_p,
       IF(action = 'updated', early_total_og, NULL) AS old_total_og, total_og AS new_total_og,
       IF(action = 'updated', early_data, NULL) AS old_data, data AS new_data
FROM kpi_rows JOIN by_arrival USING (circle, msisdn) LEFT JOIN early_combos USING (circle, msisdn)
WHERE late_records > 0
