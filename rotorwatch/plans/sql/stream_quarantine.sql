SELECT
    message_id,
    received_at,
    string_agg(field, ',' ORDER BY field_no) AS bad_fields,
    first(text ORDER BY field_no) AS first_bad_text
FROM message_fields
WHERE NOT is_good
GROUP BY message_id, received_at
