-- Each record's cells by header name: as they stand in raw, and with missing values as nulls.
-- uses: csv_lines
WITH paired AS (
    SELECT line.*, header.cells AS names,
        (len(line.cells) = len(header.cells)) IS NOT TRUE AS malformed,
        [if(malformed, NULL, nullif(cell, '')) FOR cell IN line.cells] AS filled
    FROM csv_lines AS line
    LEFT JOIN (FROM csv_lines WHERE line_no = 0) AS header USING (kind, file_id)
    WHERE line.line_no > 0 AND line.line_text <> ''
), aligned AS (
    SELECT kind, file_id, line_no, line_text, malformed, [
        filled[list_position(names, name)] FOR name IN [
            'User', 'Card', 'Year', 'Month', 'Day', 'Time', 'Amount', 'Use Chip', 'Merchant Name',
            'Merchant City', 'Merchant State', 'Zip', 'MCC', 'Errors?', 'Is Fraud?', 'Amount_VND', 'Date'
        ]
    ] AS raw
    FROM paired
), readings AS (
    SELECT *,
        [nullif(nullif(cell, 'NaN'), '"NaN"') FOR cell IN raw] AS texts,
        [regexp_extract(cell, '^[+-]?\d+$') FOR cell IN raw] AS integers,
        [regexp_extract(cell, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') FOR cell IN raw] AS numbers
    FROM aligned
)
SELECT kind, file_id, line_no, line_text, raw, malformed,
    try_cast(integers[1] AS BIGINT) AS user_id, try_cast(integers[2] AS INT) AS card,
    try_cast(integers[3] AS INT) AS txn_year, try_cast(integers[4] AS INT) AS txn_month,
    try_cast(integers[5] AS INT) AS txn_day,
    texts[6] AS txn_time, texts[7] AS amount, texts[8] AS use_chip, texts[9] AS merchant_name,
    texts[10] AS merchant_city, texts[11] AS merchant_state,
    try_cast(numbers[12] AS DOUBLE) AS zip, try_cast(integers[13] AS INT) AS mcc,
    texts[14] AS errors, texts[15] AS is_fraud,
    try_cast(numbers[16] AS DECIMAL(26, 2)) AS amount_vnd, texts[17] AS date_text
FROM readings
