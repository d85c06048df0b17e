WITH statements AS (
    SELECT * FROM account_changes WHERE account_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
),
openings AS (
    SELECT * FROM statements
    WINDOW in_order AS (PARTITION BY account_id ORDER BY changed_at)
    QUALIFY row_number() OVER in_order = 1
        OR tier IS DISTINCT FROM lag(tier) OVER in_order
        OR country IS DISTINCT FROM lag(country) OVER in_order
)
SELECT account_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to,
    valid_to IS NULL AS is_current, change_id, tier, country
FROM openings
