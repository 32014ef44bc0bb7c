WITH RECURSIVE bought AS (
    SELECT DISTINCT circle, msisdn, event_date, denomination FROM tenured_packs
),
-- Each frequent sequence with the histories that contain it, and the day on which it is complete.
held(circle, msisdn, total, items, completed) AS (
    SELECT circle, msisdn, count(*) OVER (PARTITION BY circle), []::BIGINT[], min(event_date) - 1
    FROM bought
    GROUP BY circle, msisdn
    UNION ALL
    SELECT circle, msisdn, total, list_append(items, denomination), min(event_date)
    FROM held JOIN bought USING (circle, msisdn)
    WHERE event_date > completed AND len(items) < 4
    GROUP BY circle, msisdn, total, items, denomination
    QUALIFY 100 * count(*) OVER (PARTITION BY circle, items, denomination) >= total
)
SELECT circle, array_to_string(items, '>') AS pattern, len(items)::INT AS pack_count,
       count(*) AS freq
FROM held
WHERE len(items) > 1
GROUP BY circle, items
