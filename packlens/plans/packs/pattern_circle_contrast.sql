SELECT pattern,
       count(*) FILTER (circle = 'KL' AND list_has_all(cohort.items, sets.items)) AS kl_freq,
       count(*) FILTER (circle = 'MP' AND list_has_all(cohort.items, sets.items)) AS mp_freq,
       kl_freq / nullif(count(*) FILTER (circle = 'KL'), 0) AS kl_support,
       mp_freq / nullif(count(*) FILTER (circle = 'MP'), 0) AS mp_support,
       frequent_in
FROM (
    SELECT pattern, items, IF(count(*) = 2, 'both', min(circle)) AS frequent_in
    FROM frequent_sets GROUP BY ALL
) sets, cohort
GROUP BY pattern, frequent_in
