WITH load_window AS (
    SELECT data_max_date AS sdt, least(sdt + INTERVAL 30 DAY, TIMESTAMPTZ '2026-01-01') AS edt
    FROM ({{parts/mark}})
),
batch AS ({{parts/valid_batch}})
{{parts/merged_target}}
