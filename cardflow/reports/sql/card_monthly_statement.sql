-- uses: cards
WITH months AS (
    SELECT user_id, card, date_trunc('month', txn_date)::DATE AS month_start, count(*) AS txn_count,
        sum(if(amount_usd > 0, amount_usd, 0))::DOUBLE AS purchases_usd,
        sum(if(amount_usd < 0, amount_usd, 0))::DOUBLE AS refunds_usd,
        sum(amount_usd)::DOUBLE AS net_usd, sum(amount_vnd)::DOUBLE AS net_vnd,
        (sum(sum(amount_usd)) OVER (PARTITION BY user_id, card ORDER BY month_start))::DOUBLE AS running_usd
    FROM warehouse_transactions GROUP BY user_id, card, month_start
)
SELECT m.*, c.limit_usd::DOUBLE AS limit_usd, if(c.limit_usd > 0, net_usd / c.limit_usd, NULL) AS utilisation
FROM months AS m
LEFT JOIN cards AS c ON c.user_id = m.user_id AND c.card = m.card AND exported_on <= last_day(month_start)
QUALIFY row_number() OVER (
    PARTITION BY m.user_id, m.card, month_start ORDER BY exported_on DESC, card_row_id DESC
) = 1
