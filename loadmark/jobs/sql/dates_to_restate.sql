WITH trades AS (SELECT DISTINCT trade_id, commission FROM share_trades)
SELECT traded_at::DATE AS trade_date, count(*) AS trades,
    count(DISTINCT booked.account_id) AS accounts,
    coalesce(sum(commission), 0)::DECIMAL(22, 2) AS revenue
FROM trades
JOIN ({{point_in_time_lookup}}) booked USING (trade_id)
LEFT JOIN ({{scd2_late_changes}}) truth
    ON truth.account_id = booked.account_id
    AND valid_from <= traded_at AND traded_at < coalesce(valid_to, 'infinity')
WHERE booked.tier IS DISTINCT FROM truth.tier OR booked.country IS DISTINCT FROM truth.country
GROUP BY 1
