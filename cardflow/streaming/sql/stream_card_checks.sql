-- uses: messages, cards
SELECT msg_partition, msg_offset, user_id, card, usd::DOUBLE AS amount_usd,
    c.limit_usd::DOUBLE AS limit_usd, card_row_id IS NULL AS unknown_card,
    (txn_date > last_day(expires_month)) IS TRUE AS expired, (usd > c.limit_usd) IS TRUE AS over_limit,
    (upper(use_chip) = 'CHIP TRANSACTION' AND upper(has_chip) = 'NO') IS TRUE AS chip_mismatch
FROM messages LEFT JOIN (FROM cards WHERE is_current) AS c USING (user_id, card)
WHERE user_id IS NOT NULL AND card IS NOT NULL
    AND (unknown_card OR expired OR over_limit OR chip_mismatch)
