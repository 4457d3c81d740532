-- uses: messages
WITH judged AS (
    SELECT ingest_date, usd, CASE
        WHEN corrupt THEN 'corrupt'
        WHEN is_fraud IS DISTINCT FROM 'No' THEN 'filtered'
        WHEN user_id IS NOT NULL AND card IS NOT NULL AND moment IS NOT NULL AND usd IS NOT NULL
            AND length(use_chip) <= 50 AND length(merchant_name) <= 255 AND length(merchant_city) <= 255
            AND length(coalesce(merchant_state, '')) <= 50 AND length(coalesce(errors, '')) <= 255
            THEN 'loaded'
        ELSE 'rejected' END AS outcome
    FROM messages
)
SELECT ingest_date, count(*) AS received, count(*) FILTER (outcome = 'corrupt') AS corrupt,
    count(*) FILTER (outcome = 'filtered') AS filtered,
    count(*) FILTER (outcome IN ('rejected', 'loaded')) AS landed,
    count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'loaded') AS loaded,
    coalesce(sum(usd) FILTER (outcome = 'filtered'), 0)::DOUBLE AS filtered_usd,
    coalesce(sum(usd) FILTER (outcome = 'rejected'), 0)::DOUBLE AS rejected_usd,
    coalesce(sum(usd) FILTER (outcome = 'loaded'), 0)::DOUBLE AS loaded_usd
FROM judged GROUP BY ALL
