SELECT target_table, script_execution_start_time::DATE AS run_date,
    sum(num_of_records)::BIGINT AS volume
FROM etl_runs WHERE status = 'Complete' AND num_of_records IS NOT NULL
GROUP BY ALL
