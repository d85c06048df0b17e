SELECT NULL::BIGINT AS row_key, account_id, symbol, trade_id, quantity, price, received_at,
    min(batch) OVER same_key AS first_batch, batch AS last_batch
FROM (SELECT *, if(received_at < TIMESTAMPTZ '2025-12-01', 1, 2) AS batch FROM share_trades)
WHERE account_id IS NOT NULL AND symbol IS NOT NULL
WINDOW same_key AS (PARTITION BY account_id, symbol)
QUALIFY row_number() OVER (same_key ORDER BY received_at DESC, trade_id DESC) = 1
