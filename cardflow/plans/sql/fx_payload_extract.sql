-- uses: rates
SELECT response_id, rate_date, rate::DOUBLE AS rate,
    coalesce(rate, 23000)::DOUBLE AS rate_or_fallback, is_day_rate
FROM rates
