SELECT * REPLACE (
        if(is_deleted, ({{parts/last_run_key}}) + 1, etl_runs_key) AS etl_runs_key,
        if(is_deleted, TIMESTAMPTZ '2026-01-01', modified_at) AS modified_at
    ),
    if(is_deleted, TIMESTAMPTZ '2026-01-01', NULL) AS deleted_at
FROM (
    SELECT *, NOT EXISTS (FROM tx_source WHERE tx_hash = tax_hash) AS is_deleted FROM tx_target
)
