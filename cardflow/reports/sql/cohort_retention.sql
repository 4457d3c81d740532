WITH purchases AS (
    SELECT *, date_trunc('month', min(txn_date) OVER (PARTITION BY user_id))::DATE AS cohort_month,
        datediff('month', cohort_month, txn_date) AS months_since, max(txn_date) OVER () AS last_date
    FROM warehouse_transactions WHERE amount_usd > 0
), grid AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users,
        unnest(generate_series(0, datediff('month', cohort_month, max(last_date))))::INT AS months_since
    FROM purchases GROUP BY cohort_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_users, count(DISTINCT user_id) AS active_users,
    coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd, active_users / cohort_users AS retention
FROM grid LEFT JOIN purchases USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_users
