WITH messages AS (
    SELECT * FROM tx_feed WHERE tx_hash IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_hash, changed_at ORDER BY message_id DESC) = 1
),
openings AS (
    SELECT tx_hash, status, changed_at,
        first_value(sender_address) OVER newest_first AS sender_address,
        first_value(amount) OVER newest_first AS amount
    FROM messages
    WINDOW in_order AS (PARTITION BY tx_hash ORDER BY changed_at),
        newest_first AS (PARTITION BY tx_hash ORDER BY changed_at DESC)
    QUALIFY row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
)
SELECT NULL::BIGINT AS dim_key, tx_hash, (row_number() OVER in_order)::INTEGER AS version_no,
    status, sender_address, amount, changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY tx_hash ORDER BY changed_at)
