WITH RECURSIVE trades AS (SELECT DISTINCT trade_id, received_at FROM share_trades),
runs(run_no, sdt, edt) AS (
    SELECT 1, TIMESTAMPTZ '2025-07-01', TIMESTAMPTZ '2025-07-31'
    UNION ALL
    SELECT run_no + 1, mark, least(mark + INTERVAL 30 DAY, TIMESTAMPTZ '2026-01-01')
    FROM (
        SELECT *,
            (SELECT max(received_at) FROM trades WHERE received_at BETWEEN sdt AND edt) AS mark
        FROM runs
    )
    WHERE mark > sdt
)
SELECT run_no, if(run_no = 1, 'F', 'I') AS load_type, sdt AS start_load_date, edt AS end_load_date,
    count(trade_id) AS num_of_records,
    count(trade_id) FILTER (run_no = 1 OR received_at > sdt) AS inserted,
    coalesce(min(received_at), sdt) AS data_min_date,
    coalesce(max(received_at), sdt) AS data_max_date
FROM runs LEFT JOIN trades ON received_at BETWEEN sdt AND edt
GROUP BY run_no, sdt, edt
