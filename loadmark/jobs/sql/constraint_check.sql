WITH judged AS (
    SELECT tx_key,
        id IS NULL OR count(*) OVER (PARTITION BY id) > 1 AS primary_key_id,
        count(unique_key_test) OVER (PARTITION BY unique_key_test) > 1 AS unique_test_key,
        raw_number_value IS NOT NULL AND transaction_index IS NOT NULL
            AND count(*) OVER (PARTITION BY raw_number_value, transaction_index) > 1
            AS unique_block_position,
        required_field IS NULL AS not_null_required,
        ethereum_amount < 0 AS check_amount,
        confirmed_at < source_created_at AS check_confirmed,
        etl_runs_key IS NOT NULL AND etl_runs_key NOT IN (SELECT etl_runs_key FROM etl_runs)
            AS foreign_key_run
    FROM tx_target
),
breaking_keys AS (SELECT if(COLUMNS(* EXCLUDE tx_key), tx_key, NULL) FROM judged)
SELECT name AS constraint_name, len(value) AS violations, list_min(value) AS first_tx_key,
    violations = 0 AS can_add
FROM (
    UNPIVOT (SELECT coalesce(list_distinct(list(COLUMNS(*))), []) FROM breaking_keys) ON COLUMNS(*)
)
