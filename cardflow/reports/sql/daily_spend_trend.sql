WITH calendar AS (
    SELECT lower(use_chip) AS channel, unnest(generate_series(
        min(min(txn_date)) OVER (), max(max(txn_date)) OVER (), INTERVAL 1 DAY
    ))::DATE AS day
    FROM warehouse_transactions GROUP BY channel
), daily AS (
    SELECT channel, day, count(amount_usd) AS txn_count, coalesce(sum(amount_usd), 0) AS usd
    FROM calendar LEFT JOIN warehouse_transactions ON channel = lower(use_chip) AND day = txn_date
    GROUP BY ALL
)
SELECT channel, day AS txn_date, txn_count, usd::DOUBLE AS total_usd,
    (avg(usd) OVER (series ROWS 6 PRECEDING))::DOUBLE AS mean_7d_usd,
    (sum(usd) OVER (PARTITION BY channel, last_day(day) ORDER BY day))::DOUBLE AS month_to_date_usd,
    (usd - lag(usd, 7) OVER series)::DOUBLE AS week_change_usd
FROM daily
WINDOW series AS (PARTITION BY channel ORDER BY day)
