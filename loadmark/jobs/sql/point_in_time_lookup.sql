SELECT trade_id, trade.account_id, traded_at, coalesce(account_key, -1) AS account_key,
    tier, country, count(account_key) OVER (PARTITION BY trade_id) AS fitting_versions
FROM (SELECT DISTINCT * FROM share_trades) trade LEFT JOIN account_dim version
    ON version.account_id = trade.account_id
    AND valid_from <= traded_at AND traded_at < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY trade_id ORDER BY valid_from DESC, version.account_key DESC
) = 1
