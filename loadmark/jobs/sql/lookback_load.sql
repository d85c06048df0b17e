WITH load_window AS (
    SELECT data_max_date AS mark, mark - INTERVAL 10 DAY AS sdt,
        least(mark + INTERVAL 30 DAY, TIMESTAMPTZ '2026-01-01') AS edt
    FROM ({{parts/mark}})
),
kept AS (
    SELECT * FROM ({{clean_transactions}}), load_window
    WHERE NOT is_bad
        AND (source_created_at BETWEEN sdt AND edt OR source_updated_at BETWEEN sdt AND edt)
    QUALIFY row_number() OVER (PARTITION BY tax_hash ORDER BY source_updated_at DESC, id DESC) = 1
)
SELECT tax_hash,
    CASE
        WHEN old.tax_hash IS NULL THEN 'inserted'
        WHEN old.source_updated_at IS DISTINCT FROM kept.source_updated_at
            OR old.ethereum_amount IS DISTINCT FROM kept.ethereum_amount THEN 'changed'
        ELSE 'same'
    END AS action,
    NOT (
        kept.source_created_at BETWEEN mark AND edt OR kept.source_updated_at BETWEEN mark AND edt
    ) AS behind_mark,
    kept.ethereum_amount, kept.source_updated_at
FROM kept LEFT JOIN tx_target old USING (tax_hash)
