-- uses: entries, landed, loaded
WITH days AS (
    SELECT ingest_date, count(*) FILTER (discovered) AS files, count(*) FILTER (late) AS late_files
    FROM entries WHERE ingest_date IS NOT NULL GROUP BY ALL
), ids AS (
    SELECT ingest_date, min(transaction_id) AS first_id, max(transaction_id) AS last_id
    FROM loaded GROUP BY ALL
)
SELECT ingest_date, files, late_files, count(line_no) AS records,
    count(*) FILTER (malformed) AS malformed,
    count(*) FILTER (NOT malformed AND NOT fits) AS rejected,
    count(*) FILTER (fits) AS loaded,
    count(*) FILTER (NOT malformed) AS archived,
    coalesce(sum(amount_usd) FILTER (fits), 0)::DOUBLE AS loaded_usd,
    coalesce(sum(amount_vnd) FILTER (fits), 0)::DOUBLE AS loaded_vnd,
    first_id, last_id, if(files = 0, 'no_files', 'closed') AS status
FROM days LEFT JOIN (FROM landed WHERE discovered) USING (ingest_date) LEFT JOIN ids USING (ingest_date)
GROUP BY ALL
