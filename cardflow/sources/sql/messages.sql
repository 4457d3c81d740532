-- Every message with its typed fields, its dollars, date and moment, and its ingest day.
WITH decoded AS (
    SELECT *, try(decode(msg_value)) AS text,
        if(try(json_type(text)) = 'OBJECT', text, NULL) AS body
    FROM pos_messages
), fields AS (
    SELECT msg_partition, msg_offset,
        map_from_entries(list((key, value ->> '$')) FILTER (type LIKE '%INT')) AS integers,
        map_from_entries(list((key, value ->> '$')) FILTER (type <> 'VARCHAR')) AS numbers,
        map_from_entries(list((key, value ->> '$'))) AS texts
    FROM decoded, json_each(body)
    WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
        AND (value ->> '$') NOT IN ('', 'NaN', '"NaN"')
    GROUP BY ALL
), typed AS (
    SELECT decoded.*, body IS NULL AS corrupt,
        try_cast(integers['User'] AS BIGINT) AS user_id,
        try_cast(integers['Card'] AS INT) AS card,
        try_cast(integers['Year'] AS INT) AS txn_year,
        try_cast(integers['Month'] AS INT) AS txn_month,
        try_cast(integers['Day'] AS INT) AS txn_day,
        texts['Time'] AS txn_time, texts['Amount'] AS amount, texts['Use Chip'] AS use_chip,
        texts['Merchant Name'] AS merchant_name, texts['Merchant City'] AS merchant_city,
        texts['Merchant State'] AS merchant_state,
        numbers['Zip']::DOUBLE AS zip,
        try_cast(integers['MCC'] AS INT) AS mcc,
        texts['Errors?'] AS errors, texts['Is Fraud?'] AS is_fraud
    FROM decoded LEFT JOIN fields USING (msg_partition, msg_offset)
)
SELECT *,
    make_timestamp(epoch_us(msg_ts)) + INTERVAL 7 HOUR AS local_ts,
    local_ts::DATE AS ingest_date,
    try_cast(regexp_extract(trim(translate(amount, '$,', ''), ' '), '^[+-]?\d+(\.\d+)?$')
        AS DECIMAL(14, 2)) AS usd,
    if(txn_year BETWEEN 1000 AND 9999, try(make_date(txn_year, txn_month, txn_day)), NULL) AS txn_date,
    if(regexp_full_match(txn_time, '([01]\d|2[0-3]):[0-5]\d'), txn_time || ':00', NULL) AS clock,
    txn_date + clock::TIME AS moment
FROM typed
