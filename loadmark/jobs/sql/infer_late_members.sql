WITH waiting AS (
    SELECT account_id, min(traded_at) AS valid_from, count(DISTINCT trade_id) AS waiting_trades
    FROM share_trades ANTI JOIN account_dim USING (account_id)
    WHERE account_id IS NOT NULL AND traded_at IS NOT NULL
    GROUP BY ALL
),
first_changes AS (
    SELECT * FROM account_changes WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at, change_id) = 1
)
SELECT NULL::BIGINT AS account_key, account_id, valid_from, tier, country,
    change_id IS NULL AS is_placeholder, waiting_trades
FROM waiting LEFT JOIN first_changes USING (account_id)
