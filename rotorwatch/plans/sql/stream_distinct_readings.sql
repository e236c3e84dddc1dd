SELECT DISTINCT * EXCLUDE (message_id, received_at) FROM typed_events
