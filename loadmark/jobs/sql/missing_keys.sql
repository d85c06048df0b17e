WITH unloaded AS (
    SELECT tx_hash, count(*) AS row_count,
        min(least(source_created_at, source_updated_at)) AS first_stamp
    FROM tx_source ANTI JOIN tx_target ON tx_hash = tax_hash
    WHERE tx_hash IS NOT NULL GROUP BY ALL
)
SELECT tx_hash,
    CASE
        WHEN first_stamp <= ({{parts/mark}}) THEN 'missed'
        WHEN first_stamp IS NULL THEN 'undated'
        ELSE 'not_due'
    END AS finding,
    row_count, first_stamp
FROM unloaded
UNION ALL
SELECT tax_hash, 'only_in_target', count(*), min(least(source_created_at, source_updated_at))
FROM tx_target ANTI JOIN tx_source ON tx_hash = tax_hash
GROUP BY tax_hash
