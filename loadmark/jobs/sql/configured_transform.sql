WITH stripped AS (
    SELECT DISTINCT *, regexp_replace(
        holder_name, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ) AS name
    FROM account_changes
)
SELECT change_id AS change_key, account_id, strftime(changed_at, '%Y-%m-%d %H:%M:%S') AS changed,
    strftime(received_at, '%d/%m/%Y') AS received_at,
    nullif(nullif(regexp_replace(replace(name, '\', '\\'), '[\r\n\t]+', '_', 'g'), ''), 'nan')
        AS holder,
    wallet_address, tier, country
FROM stripped
