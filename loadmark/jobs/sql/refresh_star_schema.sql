WITH fact AS (
    SELECT staged.*, tier, country, valid_from IS NULL AS is_unknown
    FROM ({{stage_revenue_fact}}) staged LEFT JOIN ({{load_account_dim}}) version
        ON version.account_id = staged.account_id
        AND valid_from <= last_traded_at AND last_traded_at < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY trade_date, staged.account_id, symbol
        ORDER BY valid_from DESC, account_key DESC
    ) = 1
)
SELECT date_trunc('month', trade_date)::DATE AS month_start, tier, country, is_unknown,
    count(DISTINCT account_id) AS accounts, sum(trades)::BIGINT AS trades,
    sum(revenue)::DECIMAL(22, 2) AS revenue
FROM fact GROUP BY ALL
