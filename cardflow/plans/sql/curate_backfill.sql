-- uses: history, rates
SELECT source_seq, txn_date, clock AS txn_time, usd::DOUBLE AS amount_usd,
    if(starts_with(amount, '$'), round(usd * coalesce(rates.rate, 23000), 2), 0)::DOUBLE AS amount_vnd,
    coalesce(rates.rate, 23000)::DOUBLE AS rate, rates.rate IS NULL AS rate_is_fallback,
    coalesce(merchant_state, '') AS merchant_state, coalesce(zip, 0) AS zip,
    coalesce(errors, 'No') AS errors
FROM history LEFT JOIN rates ON rate_date = txn_date AND is_day_rate
WHERE is_fraud = 'No'
