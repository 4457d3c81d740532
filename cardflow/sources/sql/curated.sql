-- The genuine messages with their ingest day's rate and their value in dong.
-- uses: messages, rates
SELECT messages.*, rates.rate IS NULL AS rate_is_fallback, coalesce(rates.rate, 23000) AS rate,
    if(starts_with(amount, '$'), round(usd * coalesce(rates.rate, 23000), 2), 0) AS vnd
FROM messages LEFT JOIN rates ON rate_date = ingest_date AND is_day_rate
WHERE is_fraud = 'No'
