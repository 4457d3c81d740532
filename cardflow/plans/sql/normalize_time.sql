-- uses: history
SELECT source_seq, txn_time, clock AS time_text FROM history
