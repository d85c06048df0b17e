WITH trades AS (
    SELECT DISTINCT trade_id, account_id, commission,
        date_trunc('month', traded_at)::DATE AS month_start, coalesce(sector, 'unknown') AS sector
    FROM share_trades LEFT JOIN instruments USING (symbol)
    WHERE traded_at IS NOT NULL
)
SELECT CASE grouping(month_start, sector) WHEN 0 THEN 'sector' WHEN 1 THEN 'month' ELSE 'all' END
        AS level,
    month_start, sector, count(*) AS trades, count(DISTINCT account_id) AS accounts,
    coalesce(sum(commission), 0)::DECIMAL(22, 2) AS revenue
FROM trades GROUP BY ROLLUP (month_start, sector)
