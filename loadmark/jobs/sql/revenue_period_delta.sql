WITH monthly AS (
    SELECT account_id, date_trunc('month', traded_at)::DATE AS month_start,
        coalesce(sum(commission), 0) AS amount
    FROM (SELECT DISTINCT * FROM share_trades)
    WHERE account_id IS NOT NULL AND traded_at IS NOT NULL
    GROUP BY ALL
),
month_before AS (
    SELECT account_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, amount FROM monthly
)
SELECT account_id, month_start,
    coalesce(monthly.amount, 0)::DECIMAL(22, 2) AS revenue,
    coalesce(month_before.amount, 0)::DECIMAL(22, 2) AS previous_revenue,
    (revenue - previous_revenue)::DECIMAL(22, 2) AS delta,
    delta / nullif(abs(previous_revenue), 0) AS growth,
    CASE
        WHEN month_before.amount IS NULL THEN 'started'
        WHEN monthly.amount IS NULL THEN 'stopped'
        WHEN delta > 0 THEN 'up'
        WHEN delta < 0 THEN 'down'
        ELSE 'flat'
    END AS movement
FROM monthly FULL JOIN month_before USING (account_id, month_start)
