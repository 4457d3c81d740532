-- uses: history, rates
WITH priced AS (
    SELECT *,
        coalesce((SELECT rate FROM rates ORDER BY fetched_at DESC, response_id DESC LIMIT 1), 23000) AS latest
    FROM history
)
SELECT source_seq, amount, latest::DOUBLE AS rate,
    if(starts_with(amount, '$'), round(usd * latest, 2), 0)::DOUBLE AS amount_vnd
FROM priced
