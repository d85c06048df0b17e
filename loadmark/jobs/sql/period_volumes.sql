SELECT grain, date_trunc(grain, source_created_at) AS period_start, count(*) AS transactions,
    count(*) FILTER (is_valid) AS valid_transactions, count(DISTINCT sender_address) AS senders,
    coalesce(sum(ethereum_amount), 0) AS total_amount, max(ethereum_amount) AS max_amount
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM tx_target)
WHERE source_created_at IS NOT NULL
GROUP BY ALL
