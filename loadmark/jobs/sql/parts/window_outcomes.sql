-- How a run over each of `windows` ends.
WITH counted AS (
    SELECT window_no, sdt, edt, count(id) AS num_of_records,
        count(*) FILTER (is_bad) = 0 AND count(id) = count(DISTINCT tax_hash) AS is_sound,
        min(least(source_created_at, source_updated_at)) AS first_stamp,
        max(greatest(source_created_at, source_updated_at)) AS last_stamp
    FROM windows LEFT JOIN ({{clean_transactions}})
        ON source_created_at BETWEEN sdt AND edt OR source_updated_at BETWEEN sdt AND edt
    GROUP BY ALL
)
SELECT window_no, sdt AS start_load_date, edt AS end_load_date,
    CASE WHEN is_sound THEN 'Complete' ELSE 'Error' END AS status,
    num_of_records,
    CASE WHEN is_sound THEN greatest(first_stamp, sdt) END AS data_min_date,
    CASE WHEN num_of_records = 0 THEN sdt WHEN is_sound THEN least(last_stamp, edt) END
        AS data_max_date
FROM counted
