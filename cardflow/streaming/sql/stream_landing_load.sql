-- uses: landed
SELECT ingest_date, txn_date, count(*) AS txn_count, count(DISTINCT file_id) AS files,
    sum(amount_usd)::DOUBLE AS total_usd, sum(amount_vnd)::DOUBLE AS total_vnd
FROM landed WHERE fits AND (discovered OR late)
GROUP BY ALL
