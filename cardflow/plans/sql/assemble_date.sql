-- uses: history
SELECT source_seq, txn_date, strftime(txn_date, '%d/%m/%Y') AS date_text FROM history
