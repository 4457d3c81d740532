-- uses: landed
SELECT file_id, line_no, user_id AS "UserID", card AS "Card", txn_year AS "Year",
    txn_month AS "Month", txn_day AS "Day", txn_date AS "Date", txn_time AS "Time",
    amount_usd::DOUBLE AS "AmountUSD", amount_vnd::DOUBLE AS "AmountVND", use_chip AS "UseChip",
    merchant_name AS "MerchantName", merchant_city AS "MerchantCity",
    merchant_state AS "MerchantState", zip AS "ZipCode", mcc AS "MCC", errors AS "Errors",
    is_fraud AS "IsFraud"
FROM landed WHERE discovered AND NOT malformed
