WITH calendar AS (
    SELECT symbol, unnest(range(DATE '2025-07-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS day
    FROM instruments
),
trades AS (
    SELECT DISTINCT trade_id, symbol, traded_at::DATE AS traded, commission FROM share_trades
)
SELECT calendar.symbol, day AS revenue_date,
    coalesce(sum(commission) FILTER (traded = day), 0) AS revenue,
    coalesce(sum(commission) FILTER (traded >= day - 6), 0) AS revenue_7d,
    coalesce(sum(commission) FILTER (traded >= date_trunc('month', day)), 0) AS month_to_date
FROM calendar LEFT JOIN trades
    ON trades.symbol = calendar.symbol AND traded BETWEEN day - 31 AND day
GROUP BY ALL
