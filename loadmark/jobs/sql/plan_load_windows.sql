WITH started AS (
    SELECT target_table, settings.load_type, max_days_to_load AS days, data_max_date AS mark,
        settings.load_type IN ('I', 'F') AND days BETWEEN 0 AND 36500 AS is_sound,
        CASE
            WHEN NOT is_sound THEN NULL
            WHEN settings.load_type = 'F' THEN coalesce(forced_sdt::TIMESTAMPTZ, mark)
            ELSE mark + to_days(increment_sdt::INTEGER)
        END AS sdt
    FROM load_targets settings LEFT JOIN ({{parts/last_complete_runs}}) USING (target_table)
)
SELECT target_table, load_type, mark AS prev_max_date, sdt,
    CASE
        WHEN sdt IS NULL THEN NULL
        WHEN load_type = 'F' THEN sdt + to_days(days)
        ELSE least(sdt + to_days(days), TIMESTAMPTZ '2026-01-01')
    END AS edt,
    CASE
        WHEN NOT is_sound THEN 'bad_settings'
        WHEN sdt IS NULL THEN 'no_start'
        WHEN edt < sdt THEN 'not_due'
        ELSE 'ready'
    END AS state
FROM started
