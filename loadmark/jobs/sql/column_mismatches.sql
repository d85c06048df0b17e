WITH pairs AS (
    SELECT tx_hash,
        source.source_updated_at IS NOT DISTINCT FROM target.source_updated_at AS is_silent,
        map {
            'ethereum_amount': eth_amt_001 IS DISTINCT FROM ethereum_amount,
            'is_valid': f_is_vld_bool IS DISTINCT FROM is_valid,
            'contract_address': contract_addr_x IS DISTINCT FROM contract_address,
            'gas_limit': source.gas_limit IS DISTINCT FROM target.gas_limit,
            'confirmed_at': source.confirmed_at IS DISTINCT FROM target.confirmed_at,
            'required_field': source.required_field IS DISTINCT FROM target.required_field,
            'source_created_at': source.source_created_at IS DISTINCT FROM target.source_created_at
        } AS differs
    FROM ({{parts/newest_source}}) source JOIN tx_target target ON tx_hash = tax_hash
)
SELECT column_name, count(tx_hash) AS compared,
    count(*) FILTER (differs[column_name]) AS mismatches,
    count(*) FILTER (differs[column_name] AND is_silent) AS silent_mismatches,
    min(tx_hash) FILTER (differs[column_name]) AS example_hash
FROM (
    SELECT unnest([
        'ethereum_amount', 'is_valid', 'contract_address', 'gas_limit', 'confirmed_at',
        'required_field', 'source_created_at'
    ]) AS column_name
) LEFT JOIN pairs ON true
GROUP BY column_name
