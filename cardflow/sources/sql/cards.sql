-- The card deliveries that have a key, with their typed values and the current one marked.
SELECT *,
    try_cast(regexp_extract(trim(translate(credit_limit, '$,', ''), ' '), '^[+-]?\d+(\.\d+)?$')
        AS DECIMAL(14, 2)) AS limit_usd,
    try_strptime(regexp_extract(opened, '^\d\d/\d{4}$'), '%m/%Y')::DATE AS opened_month,
    try_strptime(regexp_extract(expires, '^\d\d/\d{4}$'), '%m/%Y')::DATE AS expires_month,
    row_number() OVER (
        PARTITION BY user_id, card ORDER BY exported_on DESC, card_row_id DESC
    ) = 1 AS is_current
FROM payment_cards WHERE user_id IS NOT NULL AND card IS NOT NULL
