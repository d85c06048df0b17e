WITH candidates AS (
    SELECT tx_hash, message_id, changed_at, sender_address, amount, status FROM tx_feed
    WHERE tx_hash IS NOT NULL AND changed_at IS NOT NULL
    UNION ALL
    SELECT tax_hash, NULL, source_updated_at, sender_address, ethereum_amount, NULL FROM tx_target
)
SELECT * FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY tx_hash ORDER BY changed_at DESC NULLS LAST, message_id DESC NULLS LAST
) = 1
