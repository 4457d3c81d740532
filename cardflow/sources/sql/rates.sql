-- Every response with its rate, and whether it is the last usable one of its day.
WITH quotes AS (
    SELECT response_id, fetched_at,
        (make_timestamp(epoch_us(fetched_at)) + INTERVAL 7 HOUR)::DATE AS rate_date,
        try(json_extract(payload, '$.conversion_rates.VND'))::VARCHAR AS quote
    FROM fx_responses
), usable AS (
    SELECT * EXCLUDE (quote),
        if(try_cast(quote AS DOUBLE) > 0 AND try_cast(quote AS DOUBLE) < 1e9,
            try_cast(quote AS DECIMAL(24, 4)), NULL) AS rate
    FROM quotes
)
SELECT *, rate IS NOT NULL AND row_number() OVER (
    PARTITION BY rate_date, rate IS NULL ORDER BY fetched_at DESC, response_id DESC
) = 1 AS is_day_rate
FROM usable
