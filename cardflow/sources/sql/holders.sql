-- The user deliveries that have a key, with their income and the current one marked.
SELECT *,
    try_cast(regexp_extract(trim(translate(yearly_income, '$,', ''), ' '), '^[+-]?\d+(\.\d+)?$')
        AS DECIMAL(14, 2)) AS income_usd,
    row_number() OVER (
        PARTITION BY user_id ORDER BY exported_on DESC, holder_row_id DESC
    ) = 1 AS is_current
FROM cardholders WHERE user_id IS NOT NULL
