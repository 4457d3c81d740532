-- uses: cards, holders
SELECT user_id, card, card_row_id, brand, card_type, limit_usd::DOUBLE AS limit_usd, opened_month,
    expires_month, holder_row_id, full_name, birth_year, home_state, income_usd::DOUBLE AS income_usd
FROM (FROM cards WHERE is_current) LEFT JOIN (FROM holders WHERE is_current) USING (user_id)
