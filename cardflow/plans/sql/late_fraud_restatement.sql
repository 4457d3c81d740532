-- uses: disputes
SELECT period, date_trunc(period, txn_date)::DATE AS period_start,
    count(*) FILTER (NOT fraud) AS txn_count, count(DISTINCT user_id) FILTER (NOT fraud) AS users,
    coalesce(sum(amount_usd) FILTER (NOT fraud), 0)::DOUBLE AS total_usd,
    coalesce(sum(amount_vnd) FILTER (NOT fraud), 0)::DOUBLE AS total_vnd,
    count(*) FILTER (fraud) AS fraud_count, coalesce(sum(amount_usd) FILTER (fraud), 0)::DOUBLE AS fraud_usd
FROM (
    SELECT *, (reason = 'fraud' AND outcome = 'upheld') IS TRUE AS fraud,
        unnest(['day', 'month', 'year']) AS period
    FROM warehouse_transactions LEFT JOIN disputes USING (transaction_id)
)
GROUP BY ALL
