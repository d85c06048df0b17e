WITH columns AS (
    SELECT target_table, captured_at, data_type,
        translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM source_columns
    QUALIFY row_number() OVER (
        PARTITION BY target_table, captured_at, name ORDER BY ordinal, column_name
    ) = 1
),
steps AS (
    SELECT *, lag(captured_at) OVER (PARTITION BY target_table ORDER BY captured_at) AS previous_at
    FROM (SELECT DISTINCT target_table, captured_at FROM source_columns)
    QUALIFY previous_at IS NOT NULL
),
older AS (
    SELECT steps.*, name, data_type AS old_type FROM steps JOIN columns
        ON columns.target_table = steps.target_table AND columns.captured_at = previous_at
),
newer AS (
    SELECT steps.*, name, data_type AS new_type
    FROM steps JOIN columns USING (target_table, captured_at)
)
SELECT target_table, captured_at, name AS column_name, previous_at,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END
        AS drift,
    old_type, new_type
FROM older FULL JOIN newer USING (target_table, captured_at, previous_at, name)
WHERE old_type IS DISTINCT FROM new_type
