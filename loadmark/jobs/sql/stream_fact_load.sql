SELECT DISTINCT trade_id, strftime(trade.traded_at, '%Y%m%d')::INTEGER AS date_key, account_key,
    symbol, quantity, commission AS revenue
FROM share_trades trade JOIN ({{point_in_time_lookup}}) USING (trade_id)
WHERE trade.traded_at IS NOT NULL
