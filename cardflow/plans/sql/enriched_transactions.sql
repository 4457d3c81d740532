-- uses: cards, holders
SELECT transaction_id, w.user_id, w.card, txn_date, amount_usd::DOUBLE AS amount_usd, holder_row_id,
    home_state, credit_score, (year(txn_date) - birth_year)::INT AS age, card_row_id, brand, card_type,
    limit_usd::DOUBLE AS limit_usd
FROM warehouse_transactions AS w
LEFT JOIN holders AS h ON h.user_id = w.user_id AND h.exported_on <= txn_date
LEFT JOIN cards AS c ON c.user_id = w.user_id AND c.card = w.card AND c.exported_on <= txn_date
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY h.exported_on DESC, holder_row_id DESC, c.exported_on DESC, card_row_id DESC
) = 1
