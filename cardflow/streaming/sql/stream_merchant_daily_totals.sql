-- uses: curated
SELECT merchant_name, txn_date, count(*) AS txn_count, sum(usd)::DOUBLE AS total_usd,
    sum(vnd)::DOUBLE AS total_vnd, max(msg_ts) AS last_msg_ts
FROM curated WHERE merchant_name IS NOT NULL AND txn_date IS NOT NULL AND usd IS NOT NULL
GROUP BY ALL
