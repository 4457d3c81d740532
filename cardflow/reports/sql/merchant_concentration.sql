WITH ranked AS (
    SELECT merchant_name, sum(amount_usd) AS usd, row_number() OVER ranking AS rank_no,
        sum(usd) OVER ranking AS so_far, sum(usd) OVER () AS whole
    FROM warehouse_transactions WHERE amount_usd > 0 GROUP BY merchant_name
    WINDOW ranking AS (ORDER BY usd DESC, merchant_name)
)
SELECT merchant_name, rank_no, usd::DOUBLE AS total_usd, usd::DOUBLE / whole AS share,
    so_far::DOUBLE / whole AS cumulative_share,
    CASE WHEN so_far - usd < 0.8 * whole THEN 'A' WHEN so_far - usd < 0.95 * whole THEN 'B' ELSE 'C' END AS tier
FROM ranked
