SELECT etl_runs_key, num_of_records AS rows_logged, count(id) AS rows_now,
    rows_now - rows_logged AS difference,
    greatest(min(least(source_created_at, source_updated_at)), start_load_date) AS min_now,
    if(
        rows_now = 0,
        start_load_date,
        least(max(greatest(source_created_at, source_updated_at)), end_load_date)
    ) AS max_now
FROM (SELECT * FROM etl_runs WHERE status = 'Complete' AND target_table = 'datastore.tx_target')
LEFT JOIN tx_source
    ON source_created_at BETWEEN start_load_date AND end_load_date
    OR source_updated_at BETWEEN start_load_date AND end_load_date
GROUP BY etl_runs_key, num_of_records, start_load_date, end_load_date
