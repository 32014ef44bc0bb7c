WITH measured AS (
    SELECT circle, msisdn, snapshot, measure, number(field) AS value
    FROM (FROM profiles QUALIFY line_id = max(line_id) OVER (PARTITION BY msisdn, snapshot))
    UNPIVOT (field FOR measure IN (field_3, field_4, field_8))
    WHERE value IS NOT NULL
)
SELECT rchg_p, measure, count(*) AS subscribers,
       avg(pre.value) AS mean_pre, avg(post.value) AS mean_post,
       count(*) FILTER (post.value > pre.value) AS risen,
       count(*) FILTER (post.value < pre.value) AS fallen
FROM (FROM measured WHERE snapshot = 'pre') pre
JOIN (FROM measured WHERE snapshot = 'post') post USING (circle, msisdn, measure)
JOIN cohort USING (circle, msisdn)
GROUP BY ALL
