WITH loads AS (
    SELECT load_no::INTEGER AS load_no,
        TIMESTAMPTZ '2025-12-01' + INTERVAL (3 * (load_no - 1)) DAY AS sdt,
        least(sdt + INTERVAL 3 DAY, TIMESTAMPTZ '2026-01-01') AS edt
    FROM range(1, 12) numbers(load_no)
),
images AS (
    SELECT 0 AS load_no, tax_hash, confirmed_at::DATE AS day, ethereum_amount FROM tx_target
    UNION ALL
    SELECT load_no, tax_hash, confirmed_at::DATE, ethereum_amount
    FROM ({{clean_transactions}}) JOIN loads
        ON source_created_at BETWEEN sdt AND edt OR source_updated_at BETWEEN sdt AND edt
    WHERE NOT is_bad
    QUALIFY row_number() OVER (
        PARTITION BY load_no, tax_hash ORDER BY source_updated_at DESC, id DESC
    ) = 1
),
states AS (
    SELECT *, lag(load_no) OVER in_turn IS NULL AS is_new, lag(day) OVER in_turn AS old_day,
        lead(load_no, 1, 99) OVER in_turn AS replaced_by
    FROM images WINDOW in_turn AS (PARTITION BY tax_hash ORDER BY load_no)
),
actions AS (
    SELECT load_no, day, CASE
        WHEN is_new THEN 'inserted'
        WHEN day IS DISTINCT FROM old_day THEN 'moved_in'
        ELSE 'updated'
    END AS action
    FROM states WHERE load_no > 0
    UNION ALL
    SELECT load_no, old_day, 'moved_out' FROM states
    WHERE NOT is_new AND day IS DISTINCT FROM old_day
),
touched AS (
    SELECT load_no, day AS confirmed_date,
        count(*) FILTER (action = 'inserted') AS inserted,
        count(*) FILTER (action = 'updated') AS updated,
        count(*) FILTER (action = 'moved_in') AS moved_in,
        count(*) FILTER (action = 'moved_out') AS moved_out
    FROM actions GROUP BY ALL
)
SELECT touched.*, count(tax_hash) AS rows_after,
    coalesce(sum(ethereum_amount), 0) AS amount_after
FROM touched LEFT JOIN states ON day IS NOT DISTINCT FROM confirmed_date
    AND states.load_no <= touched.load_no AND touched.load_no < replaced_by
GROUP BY ALL
