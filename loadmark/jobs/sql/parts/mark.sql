SELECT data_max_date FROM etl_runs
WHERE status = 'Complete' AND target_table = 'datastore.tx_target'
ORDER BY etl_runs_key DESC LIMIT 1
