SELECT strftime(trade_date, '%Y%m%d')::INTEGER AS date_key, staged.account_id, symbol,
    coalesce(account_key, -1) AS account_key, trades, shares, revenue
FROM ({{stage_revenue_fact}}) staged LEFT JOIN account_dim version
    ON version.account_id = staged.account_id
    AND valid_from <= last_traded_at AND last_traded_at < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY trade_date, staged.account_id, symbol
    ORDER BY valid_from DESC, version.account_key DESC
) = 1
