SELECT circle, msisdn,
       row_number() OVER (
           PARTITION BY circle, msisdn ORDER BY max(confidence) DESC, consequent
       )::INT AS offer_rank,
       consequent AS denomination, max(confidence) AS confidence
FROM cohort JOIN rules USING (circle)
WHERE list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
GROUP BY circle, msisdn, consequent
QUALIFY offer_rank <= 3
