-- Each disputed purchase's standing notice, and how many notices match it.
SELECT transaction_id, reason, outcome, count(*) OVER (PARTITION BY transaction_id) AS notices
FROM chargebacks JOIN warehouse_transactions USING (transaction_id)
WHERE amount_usd > 0 AND txn_date <= opened_on
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY opened_on DESC, chargeback_id DESC) = 1
