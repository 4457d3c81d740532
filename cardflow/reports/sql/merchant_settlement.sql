WITH RECURSIVE days AS (
    SELECT merchant_name, txn_date, count(*) AS txn_count, sum(amount_usd) AS net,
        row_number() OVER (PARTITION BY merchant_name ORDER BY txn_date) AS day_no
    FROM warehouse_transactions WHERE coalesce(errors, 'No') = 'No' GROUP BY merchant_name, txn_date
), balances AS (
    SELECT *, net AS balance FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.*, least(balance, 0) + days.net
    FROM balances JOIN days ON days.merchant_name = balances.merchant_name AND days.day_no = balances.day_no + 1
)
SELECT merchant_name, txn_date, txn_count, net::DOUBLE AS net_usd,
    greatest(balance, 0)::DOUBLE AS payout_usd, greatest(-balance, 0)::DOUBLE AS owed_usd
FROM balances
