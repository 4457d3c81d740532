WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, card, last_day(txn_date)) AS basket, mcc
    FROM warehouse_transactions WHERE amount_usd > 0 AND mcc IS NOT NULL
), holdings AS (
    SELECT basket, [mcc] AS items, max(basket) OVER () AS n, count(*) OVER (PARTITION BY mcc) AS baskets
    FROM contents
    UNION ALL
    SELECT basket, items || [mcc], n, count(*) OVER (PARTITION BY items, mcc)
    FROM holdings JOIN contents USING (basket)
    WHERE mcc > items[-1] AND baskets >= greatest(3, 0.005 * n)
), frequent AS (
    SELECT DISTINCT items, n, baskets FROM holdings WHERE baskets >= greatest(3, 0.005 * n)
), rules AS (
    SELECT *, [item FOR item IN items IF item <> consequent] AS rest
    FROM (SELECT *, unnest(items) AS consequent FROM frequent)
)
SELECT array_to_string(rest, ',') AS antecedent, consequent, rules.baskets,
    rules.baskets / rules.n AS support, rules.baskets / premise.baskets AS confidence,
    confidence / (alone.baskets / rules.n) AS lift
FROM rules
JOIN frequent AS premise ON premise.items = rest
JOIN frequent AS alone ON alone.items = [consequent]
WHERE rules.baskets >= 0.2 * premise.baskets
