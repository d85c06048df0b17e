SELECT account_id, change_id, changed_at, name AS holder_name, wallet_address, tier, country,
    count(*) OVER (PARTITION BY account_id) AS num_changes,
    name IS NULL OR wallet_address IS NULL OR tier IS NULL OR country IS NULL AS has_missing_data
FROM (
    SELECT DISTINCT *, nullif(regexp_replace(
        holder_name, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ), '') AS name
    FROM account_changes WHERE account_id IS NOT NULL AND changed_at IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
