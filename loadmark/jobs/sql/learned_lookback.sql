WITH arrivals AS (
    SELECT *, greatest(received_at::DATE - stamp::DATE, 0) AS need,
        received_at >= TIMESTAMPTZ '2025-12-18' AS is_checked
    FROM (
        SELECT 'share_trades' AS source, trade_id, traded_at AS stamp, received_at FROM share_trades
        UNION SELECT 'tx_feed', message_id, changed_at, received_at FROM tx_feed
        UNION SELECT 'account_changes', change_id, changed_at, received_at FROM account_changes
    )
    WHERE stamp IS NOT NULL
),
training AS (
    SELECT source, need, count(*) OVER (PARTITION BY source) AS training_rows,
        row_number() OVER (PARTITION BY source ORDER BY need) AS place
    FROM arrivals WHERE NOT is_checked
),
learned AS (
    SELECT source, goal_permille, training_rows, min(need)::INTEGER AS lookback_days
    FROM training, unnest([950, 990, 999, 1000]) goals(goal_permille)
    WHERE 1000 * place >= goal_permille * training_rows
    GROUP BY ALL
)
SELECT learned.*, count(*) FILTER (is_checked) AS checked_rows,
    count(*) FILTER (is_checked AND need > lookback_days) AS missed_rows,
    count(*) FILTER (is_checked AND need > 0) AS missed_without,
    sum(len(list_filter(
        generate_series(TIMESTAMPTZ '2025-12-19', TIMESTAMPTZ '2026-01-01', INTERVAL 1 DAY),
        lambda night: received_at < night
            AND stamp BETWEEN night - INTERVAL (lookback_days + 1) DAY AND night
    )))::BIGINT AS rows_read
FROM learned JOIN arrivals USING (source)
GROUP BY ALL
