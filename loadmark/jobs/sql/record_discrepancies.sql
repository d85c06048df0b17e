WITH source AS (
    SELECT source_created_at::DATE AS day, count(*) AS size, count(DISTINCT tx_hash) AS keys,
        sum(eth_amt_001) AS amount
    FROM tx_source GROUP BY ALL
),
target AS (
    SELECT source_created_at::DATE AS day, count(*) AS size, sum(ethereum_amount) AS amount
    FROM tx_target GROUP BY ALL
)
SELECT coalesce(source.day, target.day) AS created_date, coalesce(source.size, 0) AS source_rows,
    coalesce(keys, 0) AS source_keys, coalesce(target.size, 0) AS target_rows,
    source_rows - target_rows AS row_difference,
    coalesce(source.amount, 0) - coalesce(target.amount, 0) AS amount_difference,
    row_difference = 0 AND amount_difference = 0 AS matches
FROM source FULL JOIN target ON source.day IS NOT DISTINCT FROM target.day
