SELECT tax_hash AS tx_hash, tx_key, round(ethereum_amount, 2)::DECIMAL(24, 2) AS ethereum_amount,
    event_date, sender_address, NULL::BOOLEAN AS is_active
FROM tx_target
UNION ALL BY NAME
SELECT DISTINCT tx_hash, true AS is_active FROM tx_feed ANTI JOIN tx_target ON tx_hash = tax_hash
WHERE tx_hash IS NOT NULL
