WITH windowed AS (
    SELECT coalesce(sector, 'unknown') AS sector, commission,
        time_bucket(INTERVAL 15 MINUTE, traded_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM (SELECT DISTINCT * FROM share_trades) LEFT JOIN instruments USING (symbol)
    WHERE received_at BETWEEN traded_at AND traded_at + INTERVAL 24 HOUR
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, sector, count(*) AS trades,
    coalesce(sum(commission), 0)::DECIMAL(22, 2) AS revenue
FROM windowed GROUP BY ALL
