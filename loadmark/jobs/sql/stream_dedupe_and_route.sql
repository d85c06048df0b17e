SELECT DISTINCT message_id,
    CASE
        WHEN tx_hash IS NULL OR changed_at IS NULL OR changed_at > received_at THEN 'invalid'
        WHEN received_at > changed_at + INTERVAL 24 HOUR THEN 'late'
        ELSE 'on_time'
    END AS route,
    received_at, changed_at, tx_hash, amount
FROM tx_feed
