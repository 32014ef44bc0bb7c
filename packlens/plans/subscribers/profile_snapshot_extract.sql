SELECT line_id, snapshot, msisdn, field_3, field_4, field_8
FROM profiles SEMI JOIN cohort USING (circle, msisdn)
