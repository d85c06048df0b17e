SELECT DISTINCT * FROM (
    SELECT id, unnest([
        if(NOT regexp_full_match(tx_hash, '0x[0-9a-f]{64}'), 'hash_pattern', NULL),
        if(NOT regexp_full_match(sender_address, '0x[0-9a-f]{40}'), 'sender_pattern', NULL),
        if(eth_amt_001 < 0, 'amount_range', NULL),
        if(gas_limit NOT BETWEEN 21000 AND 30000000, 'gas_range', NULL),
        if(required_field NOT IN ('node', 'relay', 'archive', 'manual'), 'origin_list', NULL),
        if(source_updated_at < source_created_at, 'stamp_order', NULL)
    ]) AS rule_name, tx_hash
    FROM tx_source
)
WHERE rule_name IS NOT NULL
