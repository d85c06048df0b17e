SELECT etl_runs_key, target_table, num_of_records,
    CASE
        WHEN num_of_records IS NULL THEN 'no_count'
        WHEN num_of_records < min_rows THEN 'too_few'
        WHEN num_of_records > max_rows THEN 'too_many'
    END AS finding,
    CASE finding WHEN 'too_few' THEN min_rows WHEN 'too_many' THEN max_rows END AS limit_rows,
    abs(num_of_records - limit_rows) AS off_by
FROM etl_runs JOIN load_targets USING (target_table)
WHERE status = 'Complete' AND finding IS NOT NULL
