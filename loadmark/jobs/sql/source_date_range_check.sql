WITH expected AS (
    SELECT unnest(range(DATE '2025-07-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS source_date
)
SELECT source_date, count(id) AS row_count, max(source_updated_at) AS last_stamp,
    CASE
        WHEN source_date IS NULL THEN 'undated'
        WHEN source_date < '2025-07-01' THEN 'too_old'
        WHEN source_date > '2025-12-31' THEN 'future'
        WHEN row_count = 0 THEN 'missing'
        ELSE 'ok'
    END AS finding
FROM expected
FULL JOIN (SELECT *, source_created_at::DATE AS source_date FROM tx_source) USING (source_date)
GROUP BY source_date
