SELECT target_table, data_max_date AS mark, script_execution_end_time AS last_success,
    (epoch_us(TIMESTAMPTZ '2026-01-01') - epoch_us(mark)) / 1e6 AS lag_seconds,
    CASE
        WHEN mark IS NULL THEN 'never_loaded'
        WHEN script_frequency NOT IN ('hourly', 'daily', 'weekly', 'monthly') THEN 'no_schedule'
        WHEN lag_seconds / 3600 > CASE script_frequency
            WHEN 'hourly' THEN 2 WHEN 'daily' THEN 48 WHEN 'weekly' THEN 336 ELSE 1440
        END THEN 'stale'
        ELSE 'fresh'
    END AS state
FROM load_targets LEFT JOIN ({{parts/last_complete_runs}}) USING (target_table)
