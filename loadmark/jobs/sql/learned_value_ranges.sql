WITH trades AS (
    SELECT DISTINCT trade_id, symbol, price, received_at >= TIMESTAMPTZ '2025-12-01' AS is_checked
    FROM share_trades WHERE symbol IS NOT NULL AND price IS NOT NULL
),
quartiles AS (
    SELECT symbol, count(*) AS n, list(price ORDER BY price)[(n + 3) // 4] AS q1,
        list(price ORDER BY price)[(3 * n + 3) // 4] AS q3
    FROM trades WHERE NOT is_checked GROUP BY symbol HAVING n >= 8
),
limits AS (
    SELECT symbol, n AS training_trades, (q1 - 3 * (q3 - q1))::DECIMAL(18, 4) AS low_limit,
        (q3 + 3 * (q3 - q1))::DECIMAL(18, 4) AS high_limit
    FROM quartiles
)
SELECT limits.*, count(trade_id) AS checked_trades, count(*) FILTER (price < low_limit) AS too_low,
    count(*) FILTER (price > high_limit) AS too_high
FROM limits LEFT JOIN (FROM trades WHERE is_checked) USING (symbol)
GROUP BY ALL
