WITH compared AS (
    SELECT *, coalesce(data_max_date <= lag(data_max_date) OVER in_order, false) AS is_idle,
        lead(etl_runs_key) OVER in_order IS NULL AS is_last
    FROM etl_runs WHERE status = 'Complete' AND data_max_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY target_table ORDER BY etl_runs_key)
),
streaks AS (
    SELECT *,
        count(*) FILTER (NOT is_idle) OVER (PARTITION BY target_table ORDER BY etl_runs_key)
            AS streak
    FROM compared
)
SELECT target_table, min(etl_runs_key) AS first_run_key, max(etl_runs_key) AS last_run_key,
    count(*) AS idle_runs, coalesce(sum(num_of_records), 0)::BIGINT AS records,
    arg_max(data_max_date, etl_runs_key) AS stuck_at, bool_or(is_last) AS is_ongoing
FROM streaks WHERE is_idle GROUP BY target_table, streak HAVING count(*) >= 3
