WITH counted AS (
    SELECT *, {state: lower(trim(merchant_state, ' ')), city: lower(trim(merchant_city, ' '))} AS place,
        count(mcc) OVER (PARTITION BY merchant_name, mcc) AS mcc_rows,
        count(*) OVER (PARTITION BY merchant_name, place) AS place_rows
    FROM warehouse_transactions
)
SELECT merchant_name, count(*) AS txn_count, min(txn_date) AS first_date, max(txn_date) AS last_date,
    first(mcc ORDER BY mcc_rows DESC, mcc) AS usual_mcc, count(DISTINCT place) AS places,
    first(place.state ORDER BY place_rows DESC, place) AS usual_state,
    first(place.city ORDER BY place_rows DESC, place) AS usual_city,
    avg((lower(use_chip) = 'online transaction')::INT) AS online_share
FROM counted GROUP BY ALL
