SELECT export_id, line_no, line_text
FROM export_lines LEFT JOIN publish_marks USING (export_id)
WHERE line_no > coalesce(rows_sent, 0)
