SELECT earlier.message_id AS old_message_id, later.message_id AS new_message_id, trip_ref, later.revision,
       date_diff('microsecond', earlier.received_at, later.received_at) / 1e6 AS delay_seconds,
       earlier.tip_amount AS old_tip, later.tip_amount AS new_tip,
       earlier.total_amount AS old_total, later.total_amount AS new_total
FROM messages AS earlier JOIN messages AS later USING (trip_ref)
WHERE earlier.is_clean AND later.is_clean AND later.revision = earlier.revision::BIGINT + 1
  AND abs(delay_seconds) <= 24 * 3600
