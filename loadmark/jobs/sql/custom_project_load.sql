WITH stamped AS (
    SELECT DISTINCT id, tx_hash, eth_amt_001,
        coalesce(date_value, CASE
            WHEN regexp_full_match(event_date, '\d\d/\d\d/\d{4}') AND event_date[7:] <> '0000'
            THEN try_strptime(event_date, ['%m/%d/%Y', '%d/%m/%Y'])::DATE
        END) AS event_date,
        source_created_at, source_updated_at
    FROM ({{parts/converted_source}})
    WHERE source_created_at IS NOT NULL AND source_updated_at IS NOT NULL
),
first_run AS (
    FROM stamped
    WHERE source_created_at BETWEEN TIMESTAMPTZ '2025-07-01' AND TIMESTAMPTZ '2025-09-29'
        OR source_updated_at BETWEEN TIMESTAMPTZ '2025-07-01' AND TIMESTAMPTZ '2025-09-29'
),
marks AS (
    SELECT least(
        coalesce(max(greatest(source_created_at, source_updated_at)), TIMESTAMPTZ '2025-07-01'),
        TIMESTAMPTZ '2025-09-29'
    ) AS mark
    FROM first_run
),
second_run AS (
    SELECT stamped.* FROM stamped, marks
    WHERE source_created_at BETWEEN mark AND mark + INTERVAL 365 DAY
        OR source_updated_at BETWEEN mark AND mark + INTERVAL 365 DAY
)
SELECT * EXCLUDE (run_no),
    CASE
        WHEN source_updated_at::DATE < DATE '2025-12-30' THEN 'earlier'
        WHEN source_updated_at::DATE = DATE '2025-12-30' THEN 'yesterday'
        WHEN source_updated_at::DATE = DATE '2025-12-31' THEN 'today'
        ELSE 'later'
    END AS recency,
    max(run_no) AS run_no
FROM (SELECT *, 1 AS run_no FROM first_run UNION ALL SELECT *, 2 FROM second_run)
GROUP BY ALL
