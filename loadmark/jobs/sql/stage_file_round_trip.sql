SELECT id, tx_hash, eth_amt_001, source_updated_at, sender_address, input_data, f_is_vld_bool,
    raw_id_str, dirty_text
FROM tx_source
