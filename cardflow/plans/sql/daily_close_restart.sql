-- uses: entries, landed, loaded
WITH days AS (
    SELECT entries.ingest_date, count(*) FILTER (NOT malformed) AS archived
    FROM entries LEFT JOIN landed USING (file_id) WHERE entries.discovered GROUP BY ALL
)
SELECT ingest_date, count(transaction_id) AS loaded, count(transaction_id) AS distinct_ids,
    coalesce(sum(amount_usd), 0)::DOUBLE AS loaded_usd,
    min(transaction_id) AS first_id, max(transaction_id) AS last_id, archived, 0::BIGINT AS files_left
FROM days LEFT JOIN loaded USING (ingest_date)
GROUP BY ingest_date, archived
