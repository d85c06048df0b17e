WITH findings(check_name, violations) AS (
    SELECT 'schema', 6 - count(*) FROM (DESCRIBE share_trades)
    WHERE column_name || ' ' || column_type IN (
        'trade_id BIGINT', 'account_id BIGINT', 'symbol VARCHAR', 'commission DECIMAL(12,2)',
        'traded_at TIMESTAMP WITH TIME ZONE', 'received_at TIMESTAMP WITH TIME ZONE'
    )
    UNION ALL
    SELECT 'nulls', count(*) FROM share_trades
    WHERE account_id IS NULL OR symbol IS NULL OR commission IS NULL OR traded_at IS NULL
    UNION ALL
    SELECT 'duplicates', count(*) - count(DISTINCT trade_id) FROM share_trades
    UNION ALL
    SELECT 'account_exists', count(account_id)
    FROM share_trades ANTI JOIN account_dim USING (account_id)
    UNION ALL
    SELECT 'symbol_exists', count(symbol) FROM share_trades ANTI JOIN instruments USING (symbol)
    UNION ALL
    SELECT 'date_range', count(*) FROM share_trades
    WHERE year(traded_at) <> 2025 OR month(traded_at) < 7
    UNION ALL
    SELECT 'row_count', if(count(*) BETWEEN 100 AND 1000000000, 0, 1) FROM share_trades
)
SELECT check_name, (SELECT count(*) FROM share_trades) AS rows_checked, violations,
    violations = 0 AS passed
FROM findings
