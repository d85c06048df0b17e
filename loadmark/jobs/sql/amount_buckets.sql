WITH tiers AS (
    SELECT wallet_address, tier FROM account_dim WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY wallet_address ORDER BY valid_from DESC, account_key DESC
    ) = 1
),
buckets AS (
    SELECT coalesce(tiers.tier, 'unknown') AS tier,
        CASE
            WHEN ethereum_amount IS NULL THEN 'missing'
            WHEN ethereum_amount < 0 THEN 'negative'
            WHEN ethereum_amount = 0 THEN 'zero'
            WHEN ethereum_amount < 0.1 THEN 'small'
            WHEN ethereum_amount < 1 THEN 'medium'
            WHEN ethereum_amount < 10 THEN 'large'
            ELSE 'huge'
        END AS bucket,
        count(*) AS transactions, coalesce(sum(ethereum_amount), 0) AS total_amount
    FROM tx_target LEFT JOIN tiers ON wallet_address = sender_address
    GROUP BY ALL
)
SELECT *, transactions / sum(transactions) OVER (PARTITION BY tier) AS share_of_tier FROM buckets
