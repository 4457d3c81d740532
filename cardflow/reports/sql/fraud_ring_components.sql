-- uses: history
WITH RECURSIVE frauds AS (
    FROM history
    WHERE is_fraud = 'Yes' AND user_id IS NOT NULL AND card IS NOT NULL AND merchant_name IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.merchant_name, b.merchant_name AS other
    FROM frauds AS a JOIN frauds AS b USING (user_id, card)
), reached AS (
    SELECT merchant_name, min(source_seq) AS seq FROM frauds GROUP BY ALL
    UNION
    SELECT other, seq FROM reached JOIN neighbours USING (merchant_name)
)
SELECT DISTINCT user_id, card, ring_id, count(DISTINCT (user_id, card)) OVER ring AS ring_cards,
    count(DISTINCT merchant_name) OVER ring AS ring_merchants, count(*) OVER ring AS ring_rows,
    coalesce(sum(usd) OVER ring, 0)::DOUBLE AS ring_usd
FROM frauds JOIN (SELECT merchant_name, min(seq) AS ring_id FROM reached GROUP BY ALL) USING (merchant_name)
WINDOW ring AS (PARTITION BY ring_id)
