-- uses: rates
SELECT txn_date, count(*) AS txn_count, count(*) FILTER (amount_vnd = 0) AS unconverted,
    count(*) FILTER (amount_vnd = amount_usd::DECIMAL(26, 2) * 23000) AS at_fallback,
    sum(amount_usd)::DOUBLE AS total_usd, sum(amount_vnd)::DOUBLE AS booked_vnd, known.rate::DOUBLE AS rate,
    (txn_date - rate_date)::INT AS rate_age_days,
    (sum(amount_vnd) - round(sum(amount_usd) * known.rate, 2))::DOUBLE AS difference_vnd
FROM warehouse_transactions ASOF LEFT JOIN (FROM rates WHERE is_day_rate) AS known ON txn_date >= rate_date
WHERE amount_usd <> 0
GROUP BY txn_date, known.rate, rate_date
