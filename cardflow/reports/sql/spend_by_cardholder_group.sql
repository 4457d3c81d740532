-- uses: cards, holders
SELECT (floor((year(txn_date) - birth_year) / 10) * 10)::INT AS age_decade, gender, card_type,
    count(*) AS purchases, count(DISTINCT user_id) AS users, sum(amount_usd)::DOUBLE AS total_usd,
    sum(amount_vnd)::DOUBLE AS total_vnd, total_usd / users AS usd_per_user
FROM warehouse_transactions
LEFT JOIN (FROM holders WHERE is_current) USING (user_id)
LEFT JOIN (FROM cards WHERE is_current) USING (user_id, card)
WHERE amount_usd > 0
GROUP BY age_decade, gender, card_type
