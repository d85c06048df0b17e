WITH orphans(relation, orphan_value) AS (
    SELECT 'trade_account', account_id::VARCHAR
    FROM share_trades ANTI JOIN account_dim USING (account_id)
    UNION ALL
    SELECT 'trade_symbol', symbol FROM share_trades ANTI JOIN instruments USING (symbol)
    UNION ALL
    SELECT 'tx_wallet', sender_address
    FROM tx_target ANTI JOIN account_dim ON sender_address = wallet_address
    UNION ALL
    SELECT 'tx_run', etl_runs_key::VARCHAR FROM tx_target ANTI JOIN etl_runs USING (etl_runs_key)
    UNION ALL
    SELECT 'run_target', target_table FROM etl_runs ANTI JOIN load_targets USING (target_table)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE orphan_value IS NOT NULL GROUP BY ALL
