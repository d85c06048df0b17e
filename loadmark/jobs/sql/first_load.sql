WITH load_window AS (SELECT TIMESTAMPTZ '2025-12-02' AS sdt, sdt + INTERVAL 30 DAY AS edt)
SELECT NULL::BIGINT AS tx_key, 1::BIGINT AS etl_runs_key, *,
    TIMESTAMPTZ '2026-01-01' AS created_at, TIMESTAMPTZ '2026-01-01' AS modified_at
FROM ({{parts/valid_batch}})
