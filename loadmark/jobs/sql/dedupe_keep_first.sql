SELECT unique_key_test, id, tx_hash, eth_amt_001, sender_address, required_field, source_created_at,
    source_updated_at, count(*) OVER (PARTITION BY unique_key_test) - 1 AS dropped_rows
FROM tx_source
QUALIFY row_number() OVER (PARTITION BY unique_key_test ORDER BY id) = 1
