WITH monthly AS (
    SELECT date_trunc('month', txn_date)::DATE AS month_start, merchant_name, count(*) AS txn_count,
        sum(amount_usd) AS usd, unnest(['value', 'count']) AS measure
    FROM warehouse_transactions GROUP BY month_start, merchant_name
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY month_start, measure ORDER BY if(measure = 'value', usd, txn_count) DESC, merchant_name
    ) AS place
    FROM monthly
)
SELECT now.month_start, now.measure, now.place::INT AS rank_no, now.merchant_name, now.txn_count,
    now.usd::DOUBLE AS total_usd, earlier.place AS previous_rank
FROM ranked AS now
LEFT JOIN ranked AS earlier ON earlier.merchant_name = now.merchant_name
    AND earlier.measure = now.measure AND earlier.month_start = now.month_start - INTERVAL 1 MONTH
WHERE now.place <= 10
