WITH paused AS (
    SELECT *, changed_at > lag(changed_at) OVER (
        PARTITION BY sender_address ORDER BY changed_at
    ) + INTERVAL 30 MINUTE AS is_after_pause
    FROM (SELECT DISTINCT * FROM tx_feed)
    WHERE sender_address IS NOT NULL
        AND received_at BETWEEN changed_at AND changed_at + INTERVAL 24 HOUR
),
numbered AS (
    SELECT *, count(*) FILTER (is_after_pause) OVER (
        PARTITION BY sender_address ORDER BY changed_at
    ) AS session_no
    FROM paused
)
SELECT sender_address, min(changed_at) AS session_start, max(changed_at) AS session_end,
    count(*) AS messages, coalesce(sum(amount), 0) AS total_amount
FROM numbered GROUP BY sender_address, session_no
