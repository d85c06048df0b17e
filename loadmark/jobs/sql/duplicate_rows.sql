SELECT id, tx_hash, eth_amt_001, source_updated_at, count(*) OVER same_hash AS group_rows,
    count(DISTINCT id) OVER same_hash AS group_ids,
    CASE
        WHEN group_ids = 1 THEN 'copy'
        WHEN count(DISTINCT (eth_amt_001, source_updated_at)) OVER same_hash > 1 THEN 'conflict'
        ELSE 'reimport'
    END AS kind
FROM tx_source
WINDOW same_hash AS (PARTITION BY tx_hash)
QUALIFY group_rows > 1
