SELECT * FROM etl_runs WHERE status = 'Complete'
QUALIFY row_number() OVER (PARTITION BY target_table ORDER BY etl_runs_key DESC) = 1
