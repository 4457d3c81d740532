-- The history export with missing values as nulls, and its dollars, date and moment.
WITH scrubbed AS (
    SELECT source_seq, user_id, card, txn_year, txn_month, txn_day, mcc,
        if(isnan(zip), NULL, zip) AS zip,
        nullif(nullif(nullif(
            COLUMNS('^(txn_time|amount|use_chip|merchant_.*|errors|is_fraud)$'),
            ''), 'NaN'), '"NaN"') AS '\1'
    FROM card_transactions
)
SELECT *,
    try_cast(regexp_extract(trim(translate(amount, '$,', ''), ' '), '^[+-]?\d+(\.\d+)?$')
        AS DECIMAL(14, 2)) AS usd,
    if(txn_year BETWEEN 1000 AND 9999, try(make_date(txn_year, txn_month, txn_day)), NULL) AS txn_date,
    if(regexp_full_match(txn_time, '([01]\d|2[0-3]):[0-5]\d'), txn_time || ':00', NULL) AS clock,
    txn_date + clock::TIME AS moment
FROM scrubbed
