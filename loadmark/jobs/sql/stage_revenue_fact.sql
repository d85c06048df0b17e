SELECT traded_at::DATE AS trade_date, account_id, symbol, count(*) AS trades,
    coalesce(sum(quantity), 0)::BIGINT AS shares,
    coalesce(sum(commission), 0)::DECIMAL(22, 2) AS revenue,
    max(traded_at) AS last_traded_at
FROM (SELECT DISTINCT * FROM share_trades)
WHERE traded_at IS NOT NULL AND account_id IS NOT NULL AND symbol IS NOT NULL
GROUP BY ALL
