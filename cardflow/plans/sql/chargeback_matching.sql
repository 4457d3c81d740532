-- uses: disputes
SELECT merchant_name, count(*) AS purchases, sum(amount_usd)::DOUBLE AS purchase_usd,
    coalesce(sum(disputes.notices), 0)::BIGINT AS notices, count(disputes.notices) AS disputed,
    count(*) FILTER (reason = 'fraud') AS fraud_claims,
    count(*) FILTER (outcome = 'upheld') AS upheld, count(*) FILTER (outcome = 'denied') AS denied,
    disputed - upheld - denied AS undecided, disputed / purchases AS chargeback_rate,
    coalesce(sum(amount_usd) FILTER (outcome = 'upheld'), 0)::DOUBLE AS loss_usd,
    coalesce(sum(amount_vnd) FILTER (outcome = 'upheld'), 0)::DOUBLE AS loss_vnd
FROM warehouse_transactions LEFT JOIN disputes USING (transaction_id)
WHERE amount_usd > 0 GROUP BY merchant_name
