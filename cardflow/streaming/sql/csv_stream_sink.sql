-- uses: curated
SELECT ingest_date, count(*) AS records, 0::BIGINT AS malformed, count(*) FILTER (
    user_id IS NOT NULL AND card IS NOT NULL AND moment IS NOT NULL AND usd IS NOT NULL
    AND length(use_chip) <= 50 AND length(merchant_name) <= 255 AND length(merchant_city) <= 255
    AND length(coalesce(merchant_state, '')) <= 50 AND length(coalesce(errors, '')) <= 255
) AS fitting
FROM curated GROUP BY ingest_date
