SELECT coalesce(contract_address, contract_addr_x) AS contract_address,
    count(*) FILTER (tax_hash IS NULL) AS added,
    count(*) FILTER (tx_hash IS NULL) AS removed,
    count(*) FILTER (tx_hash = tax_hash AND ethereum_amount IS DISTINCT FROM eth_amt_001)
        AS changed,
    coalesce(sum(ethereum_amount), 0) AS old_amount, coalesce(sum(eth_amt_001), 0) AS new_amount,
    new_amount - old_amount AS delta
FROM tx_target FULL JOIN ({{parts/newest_source}})
    ON tx_hash = tax_hash AND contract_address IS NOT DISTINCT FROM contract_addr_x
GROUP BY 1
HAVING added + removed + changed > 0
