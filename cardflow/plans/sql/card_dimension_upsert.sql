-- uses: cards
WITH judged AS (
    SELECT *, EXISTS (
        FROM cards AS earlier
        WHERE earlier.user_id = cards.user_id AND earlier.card = cards.card
            AND earlier.card_row_id < cards.card_row_id AND earlier.exported_on > cards.exported_on
    ) AS stale
    FROM cards
)
SELECT user_id, card, card_row_id, exported_on, card_type, expires, limit_usd::DOUBLE AS limit_usd,
    count(*) FILTER (NOT stale) OVER same_card - 1 AS updates,
    count(*) FILTER (stale) OVER same_card AS stale_rows
FROM judged
WINDOW same_card AS (PARTITION BY user_id, card)
QUALIFY is_current
