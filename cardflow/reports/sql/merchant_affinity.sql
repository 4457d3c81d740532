WITH customers AS (
    SELECT merchant_name, user_id, count(*) OVER (PARTITION BY merchant_name) AS size
    FROM warehouse_transactions WHERE amount_usd > 0 GROUP BY merchant_name, user_id
), pairs AS (
    SELECT a.merchant_name, b.merchant_name AS other_merchant, count(*) AS shared_users,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM customers AS a JOIN customers AS b ON a.user_id = b.user_id AND a.merchant_name <> b.merchant_name
    GROUP BY a.merchant_name, b.merchant_name, a.size, b.size
    HAVING count(*) >= 3
)
SELECT merchant_name, (row_number() OVER (
    PARTITION BY merchant_name ORDER BY jaccard DESC, shared_users DESC, other_merchant
))::INT AS rank_no, other_merchant, shared_users, jaccard
FROM pairs QUALIFY rank_no <= 5
