WITH places AS (
    SELECT CASE WHEN state IS NULL THEN 'all' WHEN city IS NULL THEN 'state' ELSE 'city' END AS grain,
        state, city, count(*) AS purchases, count(DISTINCT merchant_name) AS merchants,
        sum(amount_usd)::DOUBLE AS total_usd, sum(amount_vnd)::DOUBLE AS total_vnd
    FROM (
        SELECT *, lower(trim(merchant_state, ' ')) AS state, lower(trim(merchant_city, ' ')) AS city
        FROM warehouse_transactions WHERE amount_usd > 0
    )
    GROUP BY ROLLUP (state, city)
    HAVING count(*) > 0
)
SELECT *, total_usd / CASE grain
    WHEN 'city' THEN max(total_usd) OVER (PARTITION BY state)
    WHEN 'state' THEN max(total_usd) OVER () END AS share_of_parent
FROM places
