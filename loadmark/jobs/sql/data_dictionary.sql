SELECT target_table, column_name, ordinal, data_type, min(captured_at) OVER same_name AS first_seen,
    arg_max(column_comment, captured_at) FILTER (column_comment <> '') OVER same_name
        AS column_comment,
    max(captured_at) FILTER (snapshots.column_comment <> '') OVER same_name AS commented_at
FROM source_columns snapshots
WINDOW same_name AS (PARTITION BY target_table, column_name)
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY target_table)
