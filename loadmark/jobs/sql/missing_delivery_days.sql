WITH expected AS (
    SELECT partner,
        unnest(range(min(file_date), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS file_date
    FROM revenue_files GROUP BY partner
),
missing AS (
    SELECT *,
        file_date - (row_number() OVER (PARTITION BY partner ORDER BY file_date))::INTEGER
            AS stretch
    FROM expected ANTI JOIN revenue_files USING (partner, file_date)
)
SELECT partner, min(file_date) AS gap_start, max(file_date) AS gap_end,
    count(*)::INTEGER AS missing_days, gap_end = '2025-12-30' AS is_ongoing
FROM missing GROUP BY partner, stretch
