-- uses: messages
SELECT merchant_name, make_timestamptz((epoch_us(msg_ts) // 900000000 - back) * 900000000) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
    count(*) FILTER (errors <> 'No') AS failures, failures / count(*) AS failure_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM messages)
WHERE merchant_name IS NOT NULL
GROUP BY merchant_name, window_start
HAVING failures >= 3 AND failures * 5 >= count(*)
