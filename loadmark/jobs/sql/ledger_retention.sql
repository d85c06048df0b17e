WITH judged AS (
    SELECT etl_runs_key, target_table, status, modified_at,
        row_number() OVER (
            PARTITION BY target_table ORDER BY modified_at DESC, etl_runs_key DESC
        ) <= 5 AS is_new,
        modified_at >= TIMESTAMPTZ '2025-12-27' AS is_young,
        etl_runs_key IN (SELECT etl_runs_key FROM ({{parts/last_complete_runs}})) AS holds_mark
    FROM etl_runs
)
SELECT 'N' AS mode, etl_runs_key, target_table, status, modified_at,
    if(is_new, 'rule', 'mark') AS kept_for
FROM judged WHERE is_new OR holds_mark
UNION ALL
SELECT 'R', etl_runs_key, target_table, status, modified_at, if(is_young, 'rule', 'mark')
FROM judged WHERE is_young OR holds_mark
