-- uses: rates
SELECT transaction_id, txn_date, amount_usd::DOUBLE AS amount_usd, amount_vnd::DOUBLE AS old_vnd,
    coalesce(round(amount_usd * rate, 2), amount_vnd)::DOUBLE AS new_vnd, rate_date, rate::DOUBLE AS rate
FROM warehouse_transactions ASOF LEFT JOIN (FROM rates WHERE is_day_rate) ON txn_date >= rate_date
WHERE amount_usd <> 0 AND amount_vnd IN (0, amount_usd::DECIMAL(26, 2) * 23000)
