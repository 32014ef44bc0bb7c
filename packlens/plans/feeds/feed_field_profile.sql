WITH split_records(feed, circle, fields, needed) AS (
    SELECT 'recharge', circle, fields, needed FROM recharge_fields
    UNION ALL SELECT 'voice', circle, fields, 0 FROM voice_fields
    UNION ALL SELECT 'data', circle, [raw_msisdn, f1, f2, f3], 0 FROM data_records
    UNION ALL SELECT 'decrement', 'MP', [raw_msisdn, event_date, decrement], 0
              FROM decrement_records
    UNION ALL SELECT 'master', circle, [msisdn, net_arpu, aon], 0 FROM subscriber_master
    UNION ALL SELECT 'profile', 'MP', string_split(line, '|'), 9 FROM profile_lines
    UNION ALL SELECT 'arpu', 'KL', string_split(line, '|'), 4 FROM arpu_lines
    UNION ALL SELECT 'revenue', 'MP', string_split(line, ','), 3 FROM mp_revenue_lines
),
field_values AS (
    SELECT feed, circle, place::INT AS position,
           IF(place < len(fields), coalesce(fields[place + 1], ''), NULL) AS value
    FROM (SELECT *, unnest(range(greatest(len(fields), needed))) AS place FROM split_records)
    WHERE circle IN ('KL', 'MP')
),
forms(turn, form, pattern, iso) AS (
    VALUES (1, 'yyyy-MM-dd', '(\d{4})-(\d\d?)-(\d\d?)', '\1-\2-\3'),
           (2, 'yyyy/MM/dd', '(\d{4})/(\d\d?)/(\d\d?)', '\1-\2-\3'),
           (3, 'yyyyMMdd', '(\d{4})(\d\d)(\d\d)', '\1-\2-\3'),
           (4, 'dd-MM-yyyy', '(\d\d?)-(\d\d?)-(\d{4})', '\3-\2-\1'),
           (5, 'dd/MM/yyyy', '(\d\d?)/(\d\d?)/(\d{4})', '\3-\2-\1'),
           (6, 'dd.MM.yyyy', '(\d\d?)\.(\d\d?)\.(\d{4})', '\3-\2-\1'),
           (7, 'dd-MM-yy', '(\d\d?)-(\d\d?)-(\d\d)', '20\3-\2-\1'),
           (8, 'MM/dd/yyyy', '(\d\d?)/(\d\d?)/(\d{4})', '\3-\1-\2'),
           (9, 'MM-dd-yy', '(\d\d?)-(\d\d?)-(\d\d)', '20\3-\1-\2')
),
form_reads AS (
    SELECT feed, circle, position, turn, form, sum(copies)::BIGINT AS dates
    FROM (
        SELECT feed, circle, position, split_part(value, ' ', 1) AS day, count(*) AS copies
        FROM field_values
        WHERE regexp_matches(value, '^(\d{8}|\d+\D\d+\D\d+)( |$)')
        GROUP BY ALL
    )
    JOIN forms ON regexp_full_match(day, pattern)
    WHERE try_cast(regexp_replace(day, pattern, iso) AS DATE) >= DATE '0001-01-01'
    GROUP BY ALL
),
best_forms AS (
    SELECT feed, circle, position, dates, string_agg(form, ',' ORDER BY turn) AS date_forms
    FROM (FROM form_reads QUALIFY dates = max(dates) OVER (PARTITION BY feed, circle, position))
    GROUP BY ALL
),
counted AS (
    SELECT feed, circle, position,
           count(*) FILTER (value IS NULL) AS lacking,
           count(*) FILTER (value = '') AS blanks,
           count(*) FILTER (value <> '') AS filled,
           count(figure) AS numbers,
           count(*) FILTER (value SIMILAR TO ' *\+?\d{10,15} *') AS phone_numbers,
           min(figure) AS min_number, max(figure) AS max_number,
           max(length(value))::INT AS max_length,
           coalesce(max(dates), 0) AS dates, coalesce(max(date_forms), '') AS date_forms
    FROM (SELECT *, number(value) AS figure FROM field_values)
    LEFT JOIN best_forms USING (feed, circle, position)
    GROUP BY ALL
),
read_fields(feed, circle, form, names, places) AS (
    VALUES ('recharge', 'KL', 'yyyy-MM-dd', 'msisdn event_date denomination', [0, 1, 2]),
           ('recharge', 'MP', 'yyyy-MM-dd', 'msisdn event_date denomination', [0, 2, 3]),
           ('voice', 'KL', 'MM-dd-yy',
            'msisdn event_date local_og std_og onnet_og isd_og total_og sms',
            [0, 1, 13, 3, 5, 9, 6, 2]),
           ('voice', 'MP', 'MM-dd-yy',
            'msisdn event_date local_og std_og onnet_og isd_og total_og sms',
            [0, 1, 23, 4, 3, 19, 13, 2]),
           ('data', 'KL', 'yyyyMMdd', 'msisdn event_date data', [0, 1, 2]),
           ('data', 'MP', 'yyyy-MM-dd', 'msisdn event_date data', [0, 2, 3]),
           ('decrement', 'MP', 'yyyy-MM-dd', 'msisdn event_date decrement', [0, 1, 2]),
           ('master', 'KL', NULL, 'msisdn net_arpu aon', [0, 1, 2]),
           ('master', 'MP', NULL, 'msisdn net_arpu aon', [0, 1, 2]),
           ('profile', 'MP', NULL, 'msisdn field_3 field_4 field_8', [2, 3, 4, 8]),
           ('arpu', 'KL', NULL, 'msisdn gross_arpu net_arpu aon', [0, 1, 2, 3]),
           ('revenue', 'MP', NULL, 'msisdn net_arpu aon', [0, 1, 2])
)
SELECT counted.*,
       CASE WHEN lacking > blanks + filled THEN 'lacking'
            WHEN filled = 0 THEN 'blank'
            WHEN 2 * dates > filled THEN 'date'
            WHEN 2 * phone_numbers > filled THEN 'phone'
            WHEN 2 * numbers > filled THEN 'number'
            ELSE 'text' END AS kind,
       field,
       CASE WHEN field IS NULL THEN NULL
            WHEN field = 'msisdn' THEN kind = 'phone'
            WHEN field = 'event_date'
                THEN kind = 'date' AND list_contains(string_split(date_forms, ','), form)
            WHEN feed = 'profile' THEN kind <> 'lacking'
            WHEN feed IN ('recharge', 'arpu', 'revenue') OR field = 'aon' THEN kind = 'number'
            ELSE kind IN ('number', 'blank') END AS fits
FROM counted
LEFT JOIN (
    SELECT feed, circle, form, unnest(string_split(names, ' ')) AS field, unnest(places) AS position
    FROM read_fields
) USING (feed, circle, position)
