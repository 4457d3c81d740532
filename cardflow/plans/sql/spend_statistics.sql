SELECT period, date_trunc(period, txn_date)::DATE AS period_start, merchant_name,
    count(*) AS txn_count, count(DISTINCT user_id) AS users,
    sum(amount_usd)::DOUBLE AS total_usd, sum(amount_vnd)::DOUBLE AS total_vnd
FROM (SELECT *, unnest(['day', 'month', 'year']) AS period FROM warehouse_transactions)
GROUP BY ALL
