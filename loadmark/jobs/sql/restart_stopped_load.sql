WITH undisturbed AS (
    SELECT *, etl_runs_key = ({{parts/last_run_key}}) + 1
        AND modified_at = TIMESTAMPTZ '2026-01-01' AS is_loaded
    FROM ({{incremental_load}})
)
SELECT tax_hash, tx_key, etl_runs_key + if(is_loaded, 2, 0) AS etl_runs_key, id, ethereum_amount,
    sender_address, is_valid, source_updated_at,
    if(tx_key IS NULL, TIMESTAMPTZ '2026-01-01 00:10', created_at) AS created_at,
    if(is_loaded, TIMESTAMPTZ '2026-01-01 00:20', modified_at) AS modified_at
FROM undisturbed
