SELECT (slot // 24 + 1)::INT AS weekday_no, (slot % 24)::INT AS hour_no, weekday_no >= 6 AS is_weekend,
    count(user_id) AS purchases, count(DISTINCT user_id) AS users,
    coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd, avg(amount_usd)::DOUBLE AS mean_usd,
    purchases / nullif(sum(purchases) OVER (PARTITION BY weekday_no), 0) AS share_of_weekday
FROM range(168) AS week(slot)
LEFT JOIN warehouse_transactions ON amount_usd > 0
    AND regexp_full_match(txn_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND slot = (isodow(txn_date) - 1) * 24 + try_cast(txn_time[:2] AS INT)
GROUP BY slot
