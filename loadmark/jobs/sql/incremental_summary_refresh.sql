WITH batches(batch_no, until) AS (
    VALUES (1, TIMESTAMPTZ '2025-10-01'), (2, TIMESTAMPTZ '2025-12-01'), (3, TIMESTAMPTZ 'infinity')
),
states AS (
    SELECT * FROM tx_feed JOIN batches ON received_at < until
    WHERE tx_hash IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, tx_hash ORDER BY changed_at DESC, message_id DESC
    ) = 1
),
before_and_after AS (
    SELECT batch_no, sender_address, amount, true AS is_after FROM states
    UNION ALL
    SELECT batch_no + 1, sender_address, amount, false FROM states WHERE batch_no < 3
)
SELECT batch_no, sender_address, count(*) FILTER (is_after) AS transactions,
    coalesce(sum(amount) FILTER (is_after), 0) AS total_amount,
    transactions - count(*) FILTER (NOT is_after) AS delta_transactions,
    total_amount - coalesce(sum(amount) FILTER (NOT is_after), 0) AS delta_amount
FROM before_and_after
GROUP BY batch_no, sender_address
HAVING delta_transactions <> 0 OR delta_amount <> 0
