WITH timed AS (
    SELECT *, epoch_us(script_execution_end_time) - epoch_us(script_execution_start_time) AS took,
        if(status = 'Complete' AND took >= 0, took, NULL) AS micros,
        micros // 1000000 AS seconds,
        max(etl_runs_key) FILTER (status = 'Complete') OVER (PARTITION BY target_table) AS success
    FROM etl_runs
)
SELECT target_table, count(*) AS runs, count(*) FILTER (status = 'Complete') AS complete_runs,
    count(*) FILTER (status = 'Error') AS error_runs,
    count(*) FILTER (status = 'In Progress') AS open_runs,
    coalesce(sum(num_of_records) FILTER (status = 'Complete'), 0)::BIGINT AS records_loaded,
    avg(micros) / 1e6 AS mean_seconds,
    printf('%02d:%02d:%02d', max(seconds) // 3600, max(seconds) // 60 % 60, max(seconds) % 60)
        AS longest,
    count(*) FILTER (status = 'Error' AND (success IS NULL OR etl_runs_key > success))
        AS errors_since_success,
    arg_max(status, etl_runs_key) AS last_status
FROM timed GROUP BY target_table
