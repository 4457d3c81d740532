-- uses: messages
SELECT msg_partition, msg_offset, corrupt, user_id, card, txn_year, txn_month, txn_day, txn_time,
    amount, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, errors, is_fraud
FROM messages
