-- Every landed record in warehouse form, with the rules it breaks and what is known of its file.
-- uses: csv_records, entries
WITH formed AS (
    SELECT file_id, line_no, line_text, raw, malformed, user_id, card, txn_year, txn_month, txn_day,
        try_strptime(regexp_extract(date_text, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE AS txn_date,
        nullif(regexp_extract(txn_time, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'), '') AS txn_time,
        try_cast(regexp_extract(trim(translate(amount, '$,', ''), ' '), '^[+-]?\d+(\.\d+)?$')
            AS DECIMAL(14, 2)) AS amount_usd,
        amount_vnd, use_chip, merchant_name, merchant_city,
        coalesce(merchant_state, '') AS merchant_state, coalesce(zip, 0) AS zip, mcc,
        coalesce(errors, 'No') AS errors, is_fraud
    FROM csv_records WHERE kind = 'landed'
)
SELECT formed.*, ingest_date, discovered, late,
    if(malformed, ['malformed'], list_sort([rule FOR rule IN [
        if(user_id IS NULL, 'user_id_null', ''), if(card IS NULL, 'card_null', ''),
        if(txn_year IS NULL, 'txn_year_null', ''), if(txn_month IS NULL, 'txn_month_null', ''),
        if(txn_day IS NULL, 'txn_day_null', ''), if(txn_date IS NULL, 'txn_date_null', ''),
        if(txn_time IS NULL, 'txn_time_null', ''), if(amount_usd IS NULL, 'amount_usd_null', ''),
        if(amount_vnd IS NULL, 'amount_vnd_null', ''), if(use_chip IS NULL, 'use_chip_null', ''),
        if(merchant_name IS NULL, 'merchant_name_null', ''),
        if(merchant_city IS NULL, 'merchant_city_null', ''),
        if(is_fraud IS NULL, 'is_fraud_null', ''),
        if(length(use_chip) > 50, 'use_chip_too_long', ''),
        if(length(merchant_state) > 50, 'merchant_state_too_long', ''),
        if(length(is_fraud) > 50, 'is_fraud_too_long', ''),
        if(length(merchant_name) > 255, 'merchant_name_too_long', ''),
        if(length(merchant_city) > 255, 'merchant_city_too_long', ''),
        if(length(errors) > 255, 'errors_too_long', '')
    ] IF rule <> ''])) AS reasons,
    len(reasons) = 0 AS fits
FROM formed LEFT JOIN entries USING (file_id)
