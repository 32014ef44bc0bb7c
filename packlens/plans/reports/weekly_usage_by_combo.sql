WITH member_weeks AS (
    SELECT circle, msisdn, rchg_p, unnest(range(-3, 4))::INT AS week_no FROM cohort
)
SELECT circle, rchg_p, week_no,
       count(DISTINCT msisdn) AS members,
       count(DISTINCT msisdn) FILTER (event_date IS NOT NULL) AS active_members,
       coalesce(sum(local_og), 0) / members AS local_og,
       coalesce(sum(std_og), 0) / members AS std_og,
       coalesce(sum(onnet_og), 0) / members AS onnet_og,
       coalesce(sum(isd_og), 0) / members AS isd_og,
       coalesce(sum(total_og), 0) / members AS total_og,
       coalesce(sum(sms), 0) / members AS sms,
       coalesce(sum(data_mb), 0) / members AS data_mb
FROM member_weeks
LEFT JOIN (
    SELECT *, floor((event_date - DATE '2014-11-01') / 7)::INT AS week_no FROM usage_records
) USING (circle, msisdn, week_no)
GROUP BY circle, rchg_p, week_no
