-- uses: history
WITH purchases AS (
    FROM history WHERE user_id IS NOT NULL AND usd > 0
), medians AS (
    SELECT user_id, list(usd ORDER BY usd)[(count(*) + 1) // 2] AS median
    FROM purchases GROUP BY user_id HAVING count(*) >= 20
), norms AS (
    SELECT user_id, median, list_sort(list(abs(usd - median)))[(count(*) + 1) // 2] AS mad
    FROM purchases JOIN medians USING (user_id) GROUP BY user_id, median
)
SELECT source_seq, user_id, usd::DOUBLE AS amount_usd, median::DOUBLE AS median_usd,
    mad::DOUBLE AS mad_usd, (usd - median)::DOUBLE / mad AS score
FROM purchases JOIN norms USING (user_id)
WHERE mad > 0 AND usd > median + 20 * mad
