SELECT run.etl_runs_key, run.target_table, run.script_execution_start_time AS started_at,
    earlier.etl_runs_key AS running_key,
    (epoch_us(earlier.script_execution_end_time) - epoch_us(started_at)) / 1e6 AS early_seconds
FROM etl_runs run JOIN etl_runs earlier
    ON earlier.target_table = run.target_table
    AND earlier.script_execution_end_time > run.script_execution_start_time
    AND (earlier.script_execution_start_time, earlier.etl_runs_key)
        < (run.script_execution_start_time, run.etl_runs_key)
QUALIFY row_number() OVER (
    PARTITION BY run.etl_runs_key
    ORDER BY earlier.script_execution_end_time DESC, earlier.etl_runs_key DESC
) = 1
