WITH judged AS (
    SELECT *, avg(volume) OVER before AS baseline_mean,
        stddev_samp(volume) OVER before AS baseline_stddev,
        sum(volume) OVER before AS total, sum(volume::HUGEINT * volume) OVER before AS squares
    FROM ({{parts/daily_volumes}})
    WINDOW before AS (
        PARTITION BY target_table ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER before = 7
)
SELECT target_table, run_date, volume, baseline_mean, baseline_stddev,
    CASE
        WHEN 6 * (7 * volume - total) * (7 * volume - total) <= 63 * (7 * squares - total * total)
            THEN 'normal'
        WHEN 7 * volume > total THEN 'spike'
        ELSE 'drop'
    END AS finding
FROM judged
