SELECT date_trunc('hour', changed_at) AS window_start,
    date_trunc('hour', changed_at) + INTERVAL 1 HOUR AS window_end,
    status, count(*) AS messages, coalesce(sum(amount), 0) AS total_amount
FROM (SELECT DISTINCT * FROM tx_feed)
WHERE received_at BETWEEN changed_at AND changed_at + INTERVAL 24 HOUR
GROUP BY ALL
