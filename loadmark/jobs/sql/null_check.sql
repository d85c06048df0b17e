WITH filled AS (
    SELECT 'tx_source' AS table_name, (SELECT count(*) FROM tx_source) AS total_rows, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM tx_source) ON COLUMNS(*))
    UNION ALL
    SELECT 'share_trades', (SELECT count(*) FROM share_trades), *
    FROM (UNPIVOT (
        SELECT count(COLUMNS(*))
        FROM (
            SELECT * REPLACE (if(isnan(slippage_bps), NULL, slippage_bps) AS slippage_bps)
            FROM share_trades
        )
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, total_rows, total_rows - value AS null_rows,
    null_rows / nullif(total_rows, 0) AS null_share,
    table_name || '.' || name IN (
        'tx_source.tx_hash', 'tx_source.source_created_at', 'tx_source.source_updated_at',
        'tx_source.required_field',
        'share_trades.trade_id', 'share_trades.account_id', 'share_trades.traded_at'
    ) AS is_required,
    NOT (is_required AND null_rows > 0) AS passed
FROM filled
