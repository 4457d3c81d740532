-- uses: messages, rates
SELECT msg_partition, msg_offset, ingest_date, coalesce(rates.rate, 23000)::DOUBLE AS rate,
    rates.rate IS NULL AS rate_is_fallback
FROM messages LEFT JOIN rates ON rate_date = ingest_date AND is_day_rate
