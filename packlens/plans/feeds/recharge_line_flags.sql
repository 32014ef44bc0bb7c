SELECT line_id, circle, field_count::INT AS field_count, status, status = 'ok' AS is_valid
FROM checked_recharges
