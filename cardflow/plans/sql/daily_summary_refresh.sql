-- uses: loaded
SELECT period, date_trunc(period, txn_date)::DATE AS period_start,
    count(*) AS txn_count, count(DISTINCT user_id) AS users,
    sum(amount_usd)::DOUBLE AS total_usd, sum(amount_vnd)::DOUBLE AS total_vnd,
    max(ingest_date) AS refreshed_on
FROM (
    SELECT *, unnest(['day', 'month', 'year']) AS period
    FROM (FROM warehouse_transactions UNION ALL BY NAME FROM loaded)
)
GROUP BY ALL
