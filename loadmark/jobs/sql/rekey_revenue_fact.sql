SELECT date_key, fact.account_id, fact.symbol, fact.account_key AS old_account_key,
    if(version.account_id IS NULL, -1, version.account_key) AS account_key,
    if(version.account_id IS NULL, -1, version.account_key) IS DISTINCT FROM fact.account_key
        AS is_rekeyed,
    valid_from, tier, country, fact.trades, fact.shares, fact.revenue
FROM ({{load_revenue_fact}}) fact
JOIN ({{stage_revenue_fact}}) staged ON strftime(trade_date, '%Y%m%d')::INTEGER = date_key
    AND staged.account_id = fact.account_id AND staged.symbol = fact.symbol
LEFT JOIN ({{scd2_late_changes}}) version ON version.account_id = fact.account_id
    AND valid_from <= last_traded_at AND last_traded_at < coalesce(valid_to, 'infinity')
