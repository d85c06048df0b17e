WITH windows AS (
    SELECT (row_number() OVER (ORDER BY sdt))::INTEGER AS window_no, sdt,
        least(sdt + INTERVAL 30 DAY, TIMESTAMPTZ '2026-01-01') AS edt
    FROM range(TIMESTAMPTZ '2025-07-01', TIMESTAMPTZ '2026-01-01', INTERVAL 30 DAY) starts(sdt)
),
outcomes AS ({{parts/window_outcomes}}),
arrivals AS (
    SELECT tax_hash, 0 AS window_no FROM tx_target
    UNION ALL
    SELECT tx_hash, window_no FROM tx_source JOIN outcomes
        ON source_created_at BETWEEN start_load_date AND end_load_date
        OR source_updated_at BETWEEN start_load_date AND end_load_date
    WHERE status = 'Complete'
)
SELECT *, (
    SELECT count(DISTINCT tax_hash) FROM arrivals WHERE arrivals.window_no <= outcomes.window_no
) AS target_rows
FROM outcomes
