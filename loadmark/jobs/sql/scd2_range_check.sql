WITH proper AS (
    SELECT *, coalesce(valid_to, 'infinity') AS until FROM account_dim WHERE until > valid_from
),
reached AS (
    SELECT later.account_key, later.account_id, later.valid_from, max(earlier.until) AS reach
    FROM proper later JOIN proper earlier
        ON earlier.account_id = later.account_id AND earlier.valid_from < later.valid_from
    GROUP BY ALL
)
SELECT account_key, account_id, valid_from, 'inverted' AS defect
FROM account_dim WHERE valid_to <= valid_from
UNION ALL
SELECT account_key, account_id, valid_from, if(reach > valid_from, 'overlap', 'gap')
FROM reached WHERE reach <> valid_from
UNION ALL
SELECT account_key, account_id, valid_from, 'flag'
FROM account_dim WHERE is_current = (valid_to IS NOT NULL)
UNION ALL
SELECT arg_max(account_key, (valid_from, account_key)), account_id, max(valid_from),
    if(bool_or(is_current), 'many_current', 'no_current')
FROM account_dim GROUP BY account_id HAVING count(*) FILTER (is_current) <> 1
