-- uses: landed
SELECT ingest_date, raw[1] AS user_id, raw[2] AS card, raw[3] AS txn_year, raw[4] AS txn_month,
    raw[5] AS txn_day, raw[6] AS txn_time, raw[7] AS amount, raw[8] AS use_chip,
    raw[9] AS merchant_name, raw[10] AS merchant_city, raw[11] AS merchant_state, raw[12] AS zip,
    raw[13] AS mcc, raw[14] AS errors, raw[15] AS is_fraud, raw[16] AS amount_vnd, raw[17] AS date_text
FROM landed WHERE discovered AND NOT malformed
