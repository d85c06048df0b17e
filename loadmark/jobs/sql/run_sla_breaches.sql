WITH timed AS (
    SELECT *, (
        epoch_us(coalesce(script_execution_end_time, TIMESTAMPTZ '2026-01-01'))
        - epoch_us(script_execution_start_time)
    ) / 1e6 AS elapsed_seconds
    FROM etl_runs
)
SELECT etl_runs_key, target_table, status, elapsed_seconds,
    CASE
        WHEN elapsed_seconds <= 3600 THEN 'over_sla'
        WHEN script_execution_end_time IS NULL THEN 'abandoned'
        ELSE 'over_timeout'
    END AS finding,
    (
        SELECT min(later.etl_runs_key) FROM etl_runs later
        WHERE later.target_table = timed.target_table AND later.status = 'Complete'
            AND later.etl_runs_key > timed.etl_runs_key
    ) AS recovered_by
FROM timed WHERE elapsed_seconds > 1200
