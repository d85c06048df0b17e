SELECT strftime(traded_at, '%Y%m%d')::INTEGER AS date_key, account_id, symbol, count(*) AS trades,
    coalesce(sum(commission), 0)::DECIMAL(22, 2) AS revenue, load_no
FROM (
    SELECT DISTINCT *, if(traded_at::DATE BETWEEN '2025-11-10' AND '2025-12-31', 2, 1) AS load_no
    FROM share_trades
)
WHERE traded_at IS NOT NULL AND account_id IS NOT NULL AND symbol IS NOT NULL
    AND (load_no = 2 OR received_at < TIMESTAMPTZ '2025-12-01')
GROUP BY ALL
