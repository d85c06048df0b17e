WITH load_window AS (SELECT TIMESTAMPTZ '2025-11-01' AS sdt, sdt + INTERVAL 45 DAY AS edt),
batch AS ({{parts/valid_batch}})
{{parts/merged_target}}
