WITH entries(source, revenue_date, amount) AS (
    SELECT 'shares', traded_at::DATE, commission::DECIMAL(38, 2)
    FROM (SELECT DISTINCT * FROM share_trades)
    UNION ALL
    SELECT 'chain', source_created_at::DATE, metadata.fee_cents * 0.01
    FROM ({{parts/newest_source}})
    UNION ALL
    SELECT 'partner', file_date, amount FROM ({{partner_file_load}})
),
daily AS (
    SELECT source, revenue_date, sum(amount) AS revenue FROM entries
    WHERE revenue_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY source ORDER BY revenue_date) AS source_to_date,
    sum(revenue) OVER (ORDER BY revenue_date) AS total_to_date
FROM daily
