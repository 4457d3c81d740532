WITH sized AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start, lower(use_chip) AS channel,
        count(*) OVER (PARTITION BY month_start, channel) AS all_rows
    FROM warehouse_transactions
), labelled AS (
    SELECT *, unnest(list_distinct([lower(trim(piece, ' ')) FOR piece IN split(errors, ',')])) AS error_label
    FROM sized
)
SELECT month_start, channel, error_label, count(*) AS txn_count, count(DISTINCT user_id) AS users,
    sum(amount_usd)::DOUBLE AS total_usd, count(*) / any_value(all_rows) AS error_rate
FROM labelled WHERE error_label NOT IN ('', 'no')
GROUP BY ALL
