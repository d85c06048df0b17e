WITH forced AS (
    WITH windows(window_no, sdt, edt) AS (
        VALUES (1, TIMESTAMPTZ '2025-09-10', TIMESTAMPTZ '2025-09-20'),
            (2, TIMESTAMPTZ '2025-06-01', TIMESTAMPTZ '2025-06-11'),
            (3, TIMESTAMPTZ '2025-11-01', TIMESTAMPTZ '2025-11-21')
    )
    SELECT * FROM ({{parts/window_outcomes}})
),
marks AS (
    SELECT window_no, coalesce(
        (
            SELECT arg_max(data_max_date, earlier.window_no) FROM forced earlier
            WHERE status = 'Complete' AND earlier.window_no < runs.window_no
        ),
        ({{parts/mark}})
    ) AS prev_max_date
    FROM range(1, 5) runs(window_no)
),
following_run AS (
    WITH windows AS (
        SELECT window_no, prev_max_date AS sdt,
            least(sdt + INTERVAL 30 DAY, TIMESTAMPTZ '2026-01-01') AS edt
        FROM marks WHERE window_no = 4 AND prev_max_date IS NOT NULL
    )
    SELECT * FROM ({{parts/window_outcomes}})
)
SELECT ({{parts/last_run_key}}) + window_no AS etl_runs_key,
    if(window_no = 4, 'I', 'F') AS load_type, prev_max_date, start_load_date, end_load_date,
    status, num_of_records, data_min_date, data_max_date
FROM (FROM forced UNION ALL FROM following_run) JOIN marks USING (window_no)
