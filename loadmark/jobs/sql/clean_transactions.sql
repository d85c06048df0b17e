SELECT id, block_value AS raw_number_value, tx_hash AS tax_hash, eth_amt_001 AS ethereum_amount,
    index_value AS transaction_index, gas_limit,
    nullif(regexp_replace(
        sender_address, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ), '') AS sender_address,
    contract_addr_x AS contract_address,
    replace(input_data, '\', '') AS input_data,
    to_json(metadata)::VARCHAR AS metadata,
    date_value AS event_date, f_is_vld_bool AS is_valid, id_value AS raw_id_str,
    float_value AS raw_value_float,
    nullif(nullif(regexp_replace(dirty_text, '[\r\n\t]+', ' ', 'g'), ''), 'nan') AS dirty_text,
    unique_key_test, required_field, confirmed_at, source_created_at, source_updated_at,
    coalesce(
        tx_hash IS NULL OR source_created_at IS NULL OR source_updated_at IS NULL
        OR (raw.blck_nbr_raw_val <> '' AND block_value IS NULL)
        OR (raw.transaction_index <> '' AND index_value IS NULL)
        OR (raw.raw_id_str <> '' AND id_value IS NULL)
        OR (has_float AND float_value IS NULL)
        OR (raw.event_date <> '' AND date_value IS NULL),
        false
    ) AS is_bad
FROM ({{parts/converted_source}}) raw
