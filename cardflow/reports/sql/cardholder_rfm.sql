SELECT user_id, ((SELECT max(txn_date) FROM warehouse_transactions) - max(txn_date))::INT AS recency_days,
    count(*) AS purchases, sum(amount_usd)::DOUBLE AS total_usd,
    (1 + 5 * (rank() OVER (ORDER BY max(txn_date)) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY sum(amount_usd)) - 1) // count(*) OVER ())::INT AS monetary_score
FROM warehouse_transactions WHERE amount_usd > 0 GROUP BY user_id
