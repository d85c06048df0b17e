SELECT coalesce(max(etl_runs_key), 0) FROM etl_runs
