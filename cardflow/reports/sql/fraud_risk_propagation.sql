-- uses: history
WITH RECURSIVE steps AS (
    SELECT 0 AS step, user_id, merchant_name,
        avg((is_fraud = 'Yes')::INT) OVER (PARTITION BY merchant_name) AS own_rate, own_rate AS risk
    FROM history WHERE is_fraud IN ('Yes', 'No') AND user_id IS NOT NULL AND merchant_name IS NOT NULL
    UNION ALL
    SELECT step + 1, user_id, merchant_name, own_rate,
        0.3 * own_rate + 0.7 * avg(user_risk) OVER (PARTITION BY merchant_name)
    FROM (SELECT *, avg(risk) OVER (PARTITION BY user_id) AS user_risk FROM steps WHERE step < 10)
)
SELECT merchant_name, count(*) AS txn_count, any_value(own_rate) AS own_rate, any_value(risk) AS risk
FROM steps WHERE step = 10 GROUP BY ALL
