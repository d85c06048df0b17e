SELECT * REPLACE (
    lead(valid_from) OVER in_order AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current
)
FROM account_dim
WINDOW in_order AS (PARTITION BY account_id ORDER BY valid_from, account_key)
