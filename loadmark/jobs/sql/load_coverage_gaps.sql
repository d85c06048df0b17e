WITH spans AS (
    SELECT target_table, start_load_date AS since,
        least(end_load_date, script_execution_start_time) AS until
    FROM etl_runs WHERE status = 'Complete' AND since <= until
)
SELECT target_table,
    max(until) OVER (
        PARTITION BY target_table ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap_start,
    since AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM spans
QUALIFY gap_start < gap_end
