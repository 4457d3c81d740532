-- uses: landed
SELECT file_id, line_no, raw[17] AS date_text, txn_date FROM landed WHERE NOT malformed
