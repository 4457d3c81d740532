WITH ranked AS (
    SELECT mcc, amount_usd, count(*) OVER (PARTITION BY mcc) AS n,
        count(*) OVER (PARTITION BY mcc ORDER BY amount_usd) AS at_or_below,
        rank() OVER (PARTITION BY mcc ORDER BY amount_usd) - 1 AS below
    FROM warehouse_transactions WHERE amount_usd > 0
)
SELECT mcc, count(*) AS purchases, min(amount_usd)::DOUBLE AS min_usd,
    (min(amount_usd) FILTER (at_or_below >= 0.25 * n))::DOUBLE AS p25_usd,
    (min(amount_usd) FILTER (at_or_below >= 0.5 * n))::DOUBLE AS median_usd,
    (min(amount_usd) FILTER (at_or_below >= 0.75 * n))::DOUBLE AS p75_usd,
    (min(amount_usd) FILTER (at_or_below >= 0.99 * n))::DOUBLE AS p99_usd,
    max(amount_usd)::DOUBLE AS max_usd, avg(amount_usd)::DOUBLE AS mean_usd,
    stddev_samp(amount_usd) AS stddev_usd, count(*) FILTER (below >= 0.99 * n) AS large_purchases,
    coalesce(sum(amount_usd) FILTER (below >= 0.99 * n), 0)::DOUBLE AS large_usd
FROM ranked GROUP BY mcc
