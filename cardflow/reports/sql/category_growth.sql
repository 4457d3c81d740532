WITH monthly AS (
    SELECT mcc, date_trunc('month', txn_date)::DATE AS month_start, sum(amount_usd)::DOUBLE AS total_usd
    FROM warehouse_transactions WHERE amount_usd > 0 AND mcc IS NOT NULL GROUP BY ALL
)
SELECT now.*, now.total_usd / sum(now.total_usd) OVER (PARTITION BY now.month_start) AS share_of_month,
    now.total_usd / m.total_usd - 1 AS month_growth, now.total_usd / y.total_usd - 1 AS year_growth
FROM monthly AS now
LEFT JOIN monthly AS m ON m.mcc = now.mcc AND m.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly AS y ON y.mcc = now.mcc AND y.month_start = now.month_start - INTERVAL 1 YEAR
