-- uses: history
WITH labelled AS (
    SELECT is_fraud = 'Yes' AS fraud, usd,
        unnest(['use_chip', 'merchant_state', 'merchant_city', 'merchant_name', 'mcc', 'hour']) AS dimension,
        unnest([use_chip, merchant_state, merchant_city, merchant_name, mcc::VARCHAR, clock[:2]]) AS value
    FROM history WHERE is_fraud IN ('Yes', 'No')
)
SELECT dimension, coalesce(value, '') AS segment, count(*) AS txn_count,
    count(*) FILTER (fraud) AS fraud_count, coalesce(sum(usd) FILTER (fraud), 0)::DOUBLE AS fraud_usd,
    fraud_count / txn_count AS fraud_rate,
    fraud_rate / (SELECT nullif(avg(fraud::INT), 0) FROM labelled) AS lift
FROM labelled GROUP BY dimension, segment
