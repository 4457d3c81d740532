SELECT source_seq, printf('%02d', txn_month) AS month_text, printf('%02d', txn_day) AS day_text
FROM card_transactions
