-- uses: loaded
SELECT transaction_id, ingest_date, file_id, line_no FROM loaded
