WITH load_window AS (
    SELECT data_max_date AS sdt, least(sdt + INTERVAL 30 DAY, TIMESTAMPTZ '2026-01-01') AS edt
    FROM ({{parts/mark}})
),
judged AS (
    SELECT *,
        CASE
            WHEN is_bad THEN 'bad'
            WHEN count(*) OVER (PARTITION BY tax_hash, is_bad) > 1 THEN 'repeated'
            WHEN tax_hash IN (SELECT tax_hash FROM tx_target) THEN 'update'
            ELSE 'insert'
        END AS finding
    FROM ({{clean_transactions}}), load_window
    WHERE source_created_at BETWEEN sdt AND edt OR source_updated_at BETWEEN sdt AND edt
)
SELECT finding, count(*) AS records,
    greatest(min(least(source_created_at, source_updated_at)), sdt) AS data_min_date,
    least(max(greatest(source_created_at, source_updated_at)), edt) AS data_max_date
FROM judged GROUP BY finding, sdt, edt
