WITH last_versions AS (
    SELECT * FROM account_dim
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY valid_from DESC, account_key DESC
    ) = 1
),
applied AS (
    SELECT staged.*,
        old.account_id IS NULL OR old.valid_to IS NOT NULL
        OR old.tier IS DISTINCT FROM staged.tier
        OR old.country IS DISTINCT FROM staged.country AS opens
    FROM ({{stage_account_dim}}) staged LEFT JOIN last_versions old USING (account_id)
    WHERE old.account_id IS NULL OR changed_at > old.valid_from
)
SELECT account_key, account_id,
    if(opens IS NULL, old.holder_name, applied.holder_name) AS holder_name,
    if(opens IS NULL, old.wallet_address, applied.wallet_address) AS wallet_address,
    old.tier, old.country, valid_from,
    if(opens AND (valid_to IS NULL OR valid_to > changed_at), changed_at, valid_to) AS valid_to,
    if(opens, false, is_current) AS is_current
FROM account_dim old LEFT JOIN applied USING (account_id)
UNION ALL
SELECT NULL, account_id, holder_name, wallet_address, tier, country, changed_at, NULL, true
FROM applied WHERE opens
