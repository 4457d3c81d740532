-- uses: landed, rates
WITH mended AS (
    SELECT * REPLACE (
        coalesce(txn_date, try_cast(regexp_extract(raw[17], '^[1-9]\d{3}-\d\d-\d\d$') AS DATE)) AS txn_date,
        try_cast(regexp_extract(raw[6], '^([01]?\d|2[0-3])(:[0-5]\d){1,2}$') AS TIME)::VARCHAR AS txn_time
    )
    FROM landed
    WHERE NOT fits AND list_has_all(['amount_vnd_null', 'txn_date_null', 'txn_time_null'], reasons)
)
SELECT file_id, line_no, array_to_string(reasons, ',') AS mended, user_id, card, txn_year, txn_month,
    txn_day, txn_date, txn_time, m.amount_usd::DOUBLE AS amount_usd,
    coalesce(m.amount_vnd, round(m.amount_usd * rate, 2))::DOUBLE AS amount_vnd,
    use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, errors, is_fraud
FROM mended AS m ASOF LEFT JOIN (FROM rates WHERE is_day_rate) ON txn_date >= rate_date
WHERE txn_date IS NOT NULL AND txn_time IS NOT NULL AND coalesce(m.amount_vnd, rate) IS NOT NULL
