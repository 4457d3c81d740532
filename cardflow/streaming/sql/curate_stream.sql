-- uses: curated
SELECT msg_partition, msg_offset, ingest_date, user_id, card, txn_year,
    printf('%02d', txn_month) AS month_text, printf('%02d', txn_day) AS day_text, clock AS time_text,
    amount, use_chip, merchant_name, merchant_city, coalesce(merchant_state, '') AS merchant_state,
    coalesce(zip, 0) AS zip, mcc, coalesce(errors, 'No') AS errors, is_fraud,
    vnd::DOUBLE AS amount_vnd, strftime(txn_date, '%d/%m/%Y') AS date_text,
    rate::DOUBLE AS rate, rate_is_fallback
FROM curated
