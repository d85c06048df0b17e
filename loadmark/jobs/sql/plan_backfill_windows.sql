WITH offsets AS (
    SELECT target_table, coalesce(forced_sdt, DATE '2025-07-01') AS first_day,
        max_days_to_load::BIGINT AS days, DATE '2026-01-01' - first_day AS length,
        unnest(range(0, length, days)) AS days_in
    FROM load_targets WHERE max_days_to_load >= 1
),
windows AS (
    SELECT target_table, (days_in // days + 1)::INTEGER AS window_no,
        (first_day + days_in::INTEGER)::TIMESTAMPTZ AS sdt,
        (first_day + least(days_in + days, length)::INTEGER)::TIMESTAMPTZ AS edt
    FROM offsets
)
SELECT windows.*, count(etl_runs_key) AS complete_runs
FROM windows LEFT JOIN (FROM etl_runs WHERE status = 'Complete') runs
    ON runs.target_table = windows.target_table
    AND greatest(sdt, start_load_date) < least(edt, end_load_date)
GROUP BY ALL
