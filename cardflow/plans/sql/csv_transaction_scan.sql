-- uses: csv_records
SELECT file_id AS export_id, * EXCLUDE (kind, file_id, line_text, raw, amount_vnd, date_text)
FROM csv_records WHERE kind = 'export'
