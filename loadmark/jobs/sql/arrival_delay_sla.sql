SELECT traded_at::DATE AS trade_date, count(*) AS trades,
    count(*) FILTER (delay < 0) AS early_trades, count(*) FILTER (delay > 1200) AS late_trades,
    count(*) FILTER (received_at::DATE > traded_at::DATE) AS next_day_trades,
    sum(micros) FILTER (delay >= 0) / count(*) FILTER (delay >= 0) / 1e6 AS mean_delay_s,
    max(delay) FILTER (delay >= 0) AS max_delay_s,
    late_trades / trades AS late_share
FROM (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(traded_at) AS micros, micros / 1e6 AS delay
    FROM share_trades
)
WHERE traded_at IS NOT NULL
GROUP BY 1
