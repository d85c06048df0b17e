WITH source AS (
    SELECT id, tx_hash AS tax_hash, eth_amt_001 AS ethereum_amount, f_is_vld_bool AS is_valid,
        confirmed_at, source_updated_at
    FROM tx_source
),
target AS (
    SELECT id, tax_hash, ethereum_amount, is_valid, confirmed_at, source_updated_at FROM tx_target
)
SELECT 'source' AS side, *, count(*) AS surplus
FROM (FROM source EXCEPT ALL FROM target) GROUP BY ALL
UNION ALL
SELECT 'target', *, count(*)
FROM (FROM target EXCEPT ALL FROM source) GROUP BY ALL
