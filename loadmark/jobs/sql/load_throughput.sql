WITH timed AS (
    SELECT *, epoch_us(script_execution_end_time) - epoch_us(script_execution_start_time) AS took
    FROM etl_runs WHERE status = 'Complete'
),
weeks AS (
    SELECT target_database, date_trunc('week', script_execution_start_time)::DATE AS week_start,
        count(*) AS runs, coalesce(sum(num_of_records), 0)::BIGINT AS records,
        sum(num_of_records) FILTER (took > 0)
            / (sum(took) FILTER (took > 0 AND num_of_records IS NOT NULL) / 1e6)
            AS records_per_second
    FROM timed GROUP BY ALL
)
SELECT *,
    (sum(records) OVER (PARTITION BY target_database ORDER BY week_start))::BIGINT
        AS records_to_date
FROM weeks
