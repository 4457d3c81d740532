SELECT grouping(year, channel, mcc)::INT AS totalled, year::INT AS txn_year, channel, mcc,
    count(*) AS txn_count, count(DISTINCT user_id) AS users, sum(amount_usd)::DOUBLE AS total_usd,
    sum(amount_vnd)::DOUBLE AS total_vnd, avg(amount_usd)::DOUBLE AS mean_usd
FROM (SELECT *, year(txn_date) AS year, lower(use_chip) AS channel FROM warehouse_transactions)
GROUP BY CUBE (year, channel, mcc)
HAVING count(*) > 0
