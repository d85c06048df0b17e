WITH groups(key_name, size) AS (
    SELECT 'id', count(*) FROM tx_source GROUP BY id
    UNION ALL
    SELECT 'tx_hash', count(*) FROM tx_source GROUP BY tx_hash
    UNION ALL
    SELECT 'unique_key_test', count(*) FROM tx_source GROUP BY unique_key_test
    UNION ALL
    SELECT 'sender_nonce', count(*) FROM tx_source GROUP BY sender_address, metadata.nonce
    UNION ALL
    SELECT 'block_position', count(*) FROM tx_source GROUP BY blck_nbr_raw_val, transaction_index
)
SELECT key_name, count(size) AS distinct_keys, count(*) FILTER (size > 1) AS repeated_keys,
    coalesce(sum(size - 1), 0)::BIGINT AS excess_rows, coalesce(max(size), 0) AS largest_group,
    excess_rows = 0 AS is_unique
FROM (
    SELECT unnest(['id', 'tx_hash', 'unique_key_test', 'sender_nonce', 'block_position'])
        AS key_name
) LEFT JOIN groups USING (key_name)
GROUP BY key_name
