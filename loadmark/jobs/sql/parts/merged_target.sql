-- The target after `batch` has been merged into it by the next run.
SELECT old.tx_key, ({{parts/last_run_key}}) + 1 AS etl_runs_key, batch.*,
    CASE WHEN old.tax_hash IS NULL THEN TIMESTAMPTZ '2026-01-01' ELSE old.created_at END
        AS created_at,
    TIMESTAMPTZ '2026-01-01' AS modified_at
FROM batch LEFT JOIN tx_target old USING (tax_hash)
UNION ALL BY NAME
SELECT * FROM tx_target ANTI JOIN batch USING (tax_hash)
