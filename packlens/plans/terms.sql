-- The tables in which the jobs' SQL statements are written, as common table expressions.
-- They restate how the feeds are read for DuckDB, independently of the Spark code.
-- number(text) is spelled out when a statement is assembled: the value, or null if it is no number.

recharge_fields AS (
    SELECT line_id, circle, file_date, line,
           string_split(line, ',') AS fields,
           IF(circle = 'KL', 3, 4) AS needed,
           split_part(fields[needed - 1], ' ', 1) AS day
    FROM recharge_lines
    WHERE circle IN ('KL', 'MP')
),
checked_recharges AS (
    SELECT line_id, circle, file_date, line,
           coalesce(len(fields), 0) AS field_count,
           fields[1] AS raw_msisdn,
           IF(length(raw_msisdn) >= 10, right(raw_msisdn, 10), '0000000000') AS msisdn,
           IF(day SIMILAR TO '\d{4}-\d\d?-\d\d?' AND day >= '0001', try_cast(day AS DATE), NULL)
               AS event_date,
           trunc(number(fields[needed]))::BIGINT AS denomination,
           CASE WHEN field_count < needed THEN 'short'
                WHEN event_date IS NULL THEN 'bad_date'
                WHEN denomination IS NULL THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM recharge_fields
),
recharges AS (
    SELECT *,
           CASE circle
               WHEN 'KL' THEN denomination NOT IN (
                   10, 20, 30, 50, 65, 100, 125, 220, 250, 270, 330, 350, 351, 400, 500, 501, 551,
                   600, 700, 750, 786, 800, 900, 1000, 1001, 2000, 3000, 3500, 4000, 5000)
               ELSE denomination NOT IN (
                   5, 6, 7, 10, 20, 21, 30, 42, 47, 50, 60, 67, 70, 80, 81, 87, 100, 111, 200, 222,
                   225, 250, 270, 333, 400, 500, 750, 1000, 2000, 3000)
           END AS is_mined,
           is_mined AND NOT (circle = 'KL' AND denomination IN (60, 90, 110, 120, 130, 160))
               AS is_bonus,
           strftime(event_date, '%Y-%m') AS event_month
    FROM checked_recharges
    WHERE status = 'ok'
),
voice_fields AS (
    SELECT circle, file_date, raw_msisdn,
           split_part(event_date, ' ', 1) AS day,
           IF(circle = 'KL', [f13, f3, f5, f9, f6, f2], [f23, f4, f3, f19, f13, f2]) AS counters,
           [coalesce(field, '') FOR field IN [*COLUMNS(* EXCLUDE (circle, file_date))]] AS fields
    FROM voice_records
    WHERE circle IN ('KL', 'MP')
),
checked_voice AS (
    SELECT circle, file_date, raw_msisdn, array_to_string(fields, ',') AS line,
           IF(length(raw_msisdn) >= 10, right(raw_msisdn, 10), '0000000000') AS msisdn,
           IF(day SIMILAR TO '\d\d?-\d\d?-\d\d',
              try_cast('20' || right(day, 2) || '-' || left(day, -3) AS DATE), NULL) AS event_date,
           [IF(counter <> '', number(counter), 0) FOR counter IN counters] AS numbers,
           CASE WHEN event_date IS NULL THEN 'bad_date'
                WHEN list_count(numbers) < 6 THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM voice_fields
),
voice AS (
    SELECT circle, msisdn, event_date, file_date, strftime(event_date, '%Y-%m') AS event_month,
           numbers[1] AS local_og, numbers[2] AS std_og, numbers[3] AS onnet_og,
           numbers[4] AS isd_og, numbers[5] AS total_og, numbers[6] AS sms
    FROM checked_voice
    WHERE status = 'ok'
),
data_fields AS (
    SELECT circle, file_date, raw_msisdn, concat(raw_msisdn, ',', f1, ',', f2, ',', f3) AS line,
           split_part(IF(circle = 'KL', f1, f2), ' ', 1) AS day,
           IF(circle = 'KL', f2, f3) AS volume
    FROM data_records
    WHERE circle IN ('KL', 'MP')
),
checked_data AS (
    SELECT circle, file_date, raw_msisdn, line,
           IF(length(raw_msisdn) >= 10, right(raw_msisdn, 10), '0000000000') AS msisdn,
           CASE WHEN day < '0001' THEN NULL
                WHEN circle = 'KL' AND day SIMILAR TO '\d{8}'
                    THEN try_cast(concat_ws('-', day[1:4], day[5:6], day[7:8]) AS DATE)
                WHEN circle = 'MP' AND day SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_cast(day AS DATE)
           END AS event_date,
           IF(volume <> '', number(volume), 0) AS data,
           CASE WHEN event_date IS NULL THEN 'bad_date'
                WHEN data IS NULL THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM data_fields
),
data_use AS (
    SELECT circle, msisdn, event_date, file_date, strftime(event_date, '%Y-%m') AS event_month,
           data, IF(circle = 'MP', data / 1000, data) AS data_mb
    FROM checked_data
    WHERE status = 'ok'
),
checked_decrements AS (
    SELECT 'MP' AS circle, file_date, raw_msisdn, line,
           IF(length(raw_msisdn) >= 10, right(raw_msisdn, 10), '0000000000') AS msisdn,
           IF(day SIMILAR TO '\d{4}-\d\d?-\d\d?' AND day >= '0001', try_cast(day AS DATE), NULL)
               AS event_date,
           IF(amount <> '', number(amount), 0) AS decrement,
           CASE WHEN event_date IS NULL THEN 'bad_date'
                WHEN decrement IS NULL THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM (
        SELECT file_date, raw_msisdn, split_part(event_date, ' ', 1) AS day, decrement AS amount,
               concat(raw_msisdn, ',', event_date, ',', decrement) AS line
        FROM decrement_records
    )
),
decrements AS (SELECT * FROM checked_decrements WHERE status = 'ok'),
checked_events AS (
    SELECT 'recharge' AS feed, circle, file_date, line, raw_msisdn, msisdn, event_date, status,
           denomination::DOUBLE AS figure
    FROM checked_recharges
    UNION ALL
    SELECT 'voice', circle, file_date, line, raw_msisdn, msisdn, event_date, status, numbers[5]
    FROM checked_voice
    UNION ALL
    SELECT 'data', circle, file_date, line, raw_msisdn, msisdn, event_date, status, data
    FROM checked_data
    UNION ALL
    SELECT 'decrement', circle, file_date, line, raw_msisdn, msisdn, event_date, status, decrement
    FROM checked_decrements
),
usage_records AS (
    SELECT *, 0::DOUBLE AS data_mb, true AS is_voice FROM voice
    UNION ALL
    SELECT circle, msisdn, event_date, file_date, event_month, 0, 0, 0, 0, 0, 0, data_mb, false
    FROM data_use
),
master AS (
    SELECT circle, msisdn, number(net_arpu) AS net_arpu, trunc(number(aon))::INT AS aon
    FROM subscriber_master
    WHERE circle IN ('KL', 'MP') AND msisdn <> '' AND number(aon) IS NOT NULL
),
profiles AS (
    SELECT line_id, 'MP' AS circle,
           IF(file_date = DATE '2014-11-06', 'pre', 'post') AS snapshot,
           IF(length(fields[3]) >= 10, right(fields[3], 10), '0000000000') AS msisdn,
           fields[4] AS field_3, fields[5] AS field_4, fields[9] AS field_8
    FROM (SELECT *, string_split(line, '|') AS fields FROM profile_lines)
    WHERE len(fields) >= 9 AND file_date IN (DATE '2014-11-06', DATE '2014-12-06')
),
arpu AS (
    SELECT line_id, file_date, 'KL' AS circle, fields[1] AS msisdn,
           number(fields[2]) AS gross_arpu, number(fields[3]) AS net_arpu,
           trunc(number(fields[4]))::INT AS aon
    FROM (SELECT *, string_split(line, '|') AS fields FROM arpu_lines)
    WHERE msisdn <> '' AND gross_arpu + net_arpu + aon IS NOT NULL
),
monthly_revenue AS (
    SELECT circle, msisdn, strftime(file_date - INTERVAL 1 MONTH, '%Y-%m') AS event_month, net_arpu
    FROM (
        SELECT line_id, file_date, circle, msisdn, net_arpu FROM arpu
        UNION ALL
        SELECT line_id, file_date, 'MP', fields[1], number(fields[2])
        FROM (SELECT *, string_split(line, ',') AS fields FROM mp_revenue_lines)
        WHERE fields[1] <> '' AND number(fields[2]) + number(fields[3]) IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY circle, msisdn, event_month ORDER BY file_date DESC, line_id DESC) = 1
),
tenured AS (SELECT DISTINCT circle, msisdn FROM master WHERE aon >= 120),
tenured_recharges AS (SELECT * FROM recharges SEMI JOIN tenured USING (circle, msisdn)),
tenured_packs AS (SELECT * FROM tenured_recharges WHERE is_bonus),
mined_packs AS (SELECT * FROM tenured_recharges WHERE is_mined AND month(event_date) = 11),
cohort_packs AS (
    SELECT DISTINCT circle, msisdn, denomination FROM tenured_packs WHERE month(event_date) = 11
),
cohort AS (
    SELECT circle, msisdn, list_sort(list(denomination)) AS items,
           array_to_string(items, '_') AS rchg_p
    FROM cohort_packs
    GROUP BY circle, msisdn
),
cohort_sizes AS (SELECT circle, count(*) AS baskets FROM cohort GROUP BY circle),
-- Every frequent set with the members who hold it, grown one dearer pack at a time.
held_sets(circle, msisdn, items) AS (
    SELECT circle, msisdn, []::BIGINT[] FROM cohort
    UNION ALL
    SELECT circle, msisdn, list_append(items, denomination)
    FROM held_sets JOIN cohort_packs USING (circle, msisdn) JOIN cohort_sizes USING (circle)
    WHERE items = [] OR denomination > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY circle, items, denomination) >= baskets
),
frequent_sets AS (
    SELECT circle, items, array_to_string(items, '_') AS pattern, count(*) AS freq
    FROM held_sets
    WHERE items <> []
    GROUP BY circle, items
),
rules AS (
    SELECT whole.circle, part.items AS antecedent, pack.items[1] AS consequent, whole.freq,
           whole.freq / baskets AS support, whole.freq / part.freq AS confidence,
           confidence / (pack.freq / baskets) AS lift
    FROM frequent_sets whole
    JOIN frequent_sets part USING (circle)
    JOIN frequent_sets pack USING (circle)
    JOIN cohort_sizes USING (circle)
    WHERE len(pack.items) = 1 AND list_sort(part.items || pack.items) = whole.items
      AND 4 * whole.freq >= part.freq
),
november_voice AS (
    SELECT circle, msisdn, sum(COLUMNS('_og$|^sms$'))
    FROM voice WHERE month(event_date) = 11 GROUP BY ALL
),
november_data AS (
    SELECT circle, msisdn, sum(data) AS data FROM data_use WHERE month(event_date) = 11 GROUP BY ALL
),
recharge_measures AS (
    SELECT circle, msisdn, event_date, event_month, IF(is_bonus, denomination, NULL) AS pack,
           IF(is_bonus, 0, denomination)::DOUBLE AS non_bonus_rchg_amt,
           IF(is_bonus, denomination, 0)::DOUBLE AS bonus_rchg_amt,
           IF(is_bonus, 0, 1) AS n_bonus_rchg_cnt, IF(is_bonus, 1, 0) AS bonus_rchg_cnt
    FROM recharges
),
monthly_recharges AS (
    SELECT circle, msisdn, event_month,
           string_agg(DISTINCT pack, '_' ORDER BY pack) AS rchg_p,
           sum(COLUMNS('_amt$')), sum(COLUMNS('_cnt$'))::BIGINT
    FROM recharge_measures
    GROUP BY ALL
),
kpi_rows AS (
    SELECT circle, msisdn, rchg_p,
           coalesce(local_og, 0) AS local_og, coalesce(std_og, 0) AS std_og,
           coalesce(onnet_og, 0) AS onnet_og, coalesce(isd_og, 0) AS isd_og,
           coalesce(total_og, 0) AS total_og, coalesce(sms, 0) AS sms, data,
           non_bonus_rchg_amt, bonus_rchg_amt, n_bonus_rchg_cnt, bonus_rchg_cnt, net_arpu, aon
    FROM cohort
    JOIN master USING (circle, msisdn)
    JOIN november_data USING (circle, msisdn)
    JOIN (
        SELECT circle, msisdn, sum(COLUMNS('_amt$')), sum(COLUMNS('_cnt$'))::BIGINT
        FROM recharge_measures WHERE month(event_date) = 11 GROUP BY ALL
    ) USING (circle, msisdn)
    LEFT JOIN november_voice USING (circle, msisdn)
    WHERE aon >= 120
),
pooled AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * REPLACE (IF(circle = 'MP', data / 1000, data) AS data)
    FROM kpi_rows
),
kpi_names AS (
    SELECT ['local_og', 'std_og', 'onnet_og', 'isd_og', 'total_og', 'sms', 'data',
            'non_bonus_rchg_amt', 'bonus_rchg_amt', 'n_bonus_rchg_cnt', 'bonus_rchg_cnt',
            'net_arpu', 'aon'] AS names
),
kpi_values AS (
    SELECT row_id, circle, msisdn, rchg_p, net_arpu IS NOT NULL AS has_revenue,
           unnest((FROM kpi_names)) AS kpi,
           unnest([local_og, std_og, onnet_og, isd_og, total_og, sms, data,
                   non_bonus_rchg_amt, bonus_rchg_amt, n_bonus_rchg_cnt, bonus_rchg_cnt,
                   net_arpu, aon]) AS value
    FROM pooled
),
bounds AS (
    SELECT kpi, quantile_cont(value, 0.01) AS low, quantile_cont(value, 0.99) AS high
    FROM kpi_values
    GROUP BY kpi
),
bounded_values AS (
    SELECT *, CASE WHEN value < low THEN low WHEN value > high THEN high ELSE value END AS clipped,
           IF(high > low, (clipped - low) / (high - low), 0 * abs(value)) AS scaled
    FROM kpi_values JOIN bounds USING (kpi)
),
ranked_combos AS (
    SELECT circle, rchg_p, count(*) AS size,
           row_number() OVER (PARTITION BY circle ORDER BY count(*) DESC, rchg_p)::INT AS size_rank
    FROM pooled
    GROUP BY circle, rchg_p
),
combo_moves AS (
    SELECT circle, coalesce(october.rchg_p, 'none') AS from_combo,
           coalesce(november.rchg_p, 'none') AS to_combo, count(*) AS subscribers
    FROM tenured
    LEFT JOIN (FROM monthly_recharges WHERE event_month = '2014-10') october USING (circle, msisdn)
    LEFT JOIN (FROM monthly_recharges WHERE event_month = '2014-11') november USING (circle, msisdn)
    GROUP BY ALL
)
