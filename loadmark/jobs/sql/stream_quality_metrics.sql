SELECT received_at::DATE AS received_date, sum(copies)::BIGINT AS deliveries,
    sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (tx_hash IS NULL) AS null_keys,
    count(*) FILTER (changed_at IS NULL) AS undated,
    count(*) FILTER (changed_at > received_at) AS early,
    count(*) FILTER (received_at > changed_at + INTERVAL 20 MINUTE) AS late,
    count(*) FILTER (
        status IS NULL OR status NOT IN ('pending', 'confirmed', 'failed', 'final', 'reverted')
    ) AS bad_status,
    max(changed_at) AS newest_change
FROM (SELECT *, count(*) AS copies FROM tx_feed GROUP BY ALL)
GROUP BY 1
