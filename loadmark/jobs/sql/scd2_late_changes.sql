WITH statements AS (
    SELECT * FROM (
        SELECT account_id, tier, country, valid_from, 0 AS rank, account_key AS tie FROM account_dim
        UNION ALL
        SELECT account_id, tier, country, changed_at, 1, change_id FROM account_changes
        WHERE account_id IS NOT NULL AND changed_at IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY account_id, valid_from ORDER BY rank DESC, tie DESC) = 1
),
openings AS (
    SELECT * FROM statements
    WINDOW in_order AS (PARTITION BY account_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_order = 1
        OR tier IS DISTINCT FROM lag(tier) OVER in_order
        OR country IS DISTINCT FROM lag(country) OVER in_order
)
SELECT (
        SELECT max(account_key) FROM account_dim old
        WHERE old.account_id = openings.account_id AND old.valid_from = openings.valid_from
    ) AS account_key,
    account_id, tier, country, valid_from,
    lead(valid_from) OVER in_order AS valid_to, lead(valid_from) OVER in_order IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY account_id ORDER BY valid_from)
