SELECT tx_key, sender_address, source_created_at, row_number() OVER in_order AS sequence_no,
    coalesce(sum(ethereum_amount) OVER in_order, 0) AS running_amount
FROM tx_target
WHERE sender_address IS NOT NULL AND source_created_at IS NOT NULL
WINDOW in_order AS (PARTITION BY sender_address ORDER BY source_created_at, tx_key)
