WITH marks AS (
    SELECT target_table, data_max_date AS mark FROM ({{parts/last_complete_runs}})
    WHERE mark IS NOT NULL
),
considered AS (
    SELECT target_table, upstream FROM ({{table_lineage}})
    UNION
    SELECT target_table, target_table FROM marks
)
SELECT own.target_table, own.mark AS own_mark, other.mark AS effective_mark,
    upstream AS held_back_by
FROM marks own JOIN considered USING (target_table)
JOIN marks other ON other.target_table = upstream
QUALIFY row_number() OVER (
    PARTITION BY own.target_table ORDER BY other.mark, upstream <> own.target_table, upstream
) = 1
