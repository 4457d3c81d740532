-- uses: csv_records, messages
SELECT first(file_id ORDER BY file_id, line_no) AS export_id,
    first(line_no ORDER BY file_id, line_no) AS line_no,
    count(file_id) AS sent_records, count(msg_offset) AS messages,
    if(count(msg_offset) < count(file_id), 'lost', 'extra') AS finding
FROM (
    SELECT csv_records.* FROM csv_records JOIN publish_marks ON file_id = export_id
    WHERE kind = 'export' AND NOT malformed AND line_no <= rows_sent
    UNION ALL BY NAME
    FROM messages WHERE NOT corrupt
)
GROUP BY user_id, card, txn_year, txn_month, txn_day, txn_time, amount, use_chip, merchant_name,
    merchant_city, merchant_state, zip, mcc, errors, is_fraud
HAVING count(file_id) NOT IN (0, count(msg_offset))
