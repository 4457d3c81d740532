-- uses: landed, loaded
WITH archives AS (
    SELECT ingest_date, count(*) AS archived FROM landed WHERE discovered AND NOT malformed GROUP BY ALL
)
SELECT ingest_date, archived, count(transaction_id) AS expected,
    count(transaction_id) FILTER (day(ingest_date) % 2 = 0) AS found,
    count(transaction_id) FILTER (day(ingest_date) % 2 = 1) AS restored,
    min(transaction_id) AS first_id, max(transaction_id) AS last_id,
    coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd, coalesce(sum(amount_vnd), 0)::DOUBLE AS total_vnd
FROM archives LEFT JOIN loaded USING (ingest_date) GROUP BY ALL
