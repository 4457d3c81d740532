-- uses: messages
SELECT ingest_date,
    CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'ahead' WHEN lag < 180 THEN 'on_time'
        WHEN lag < 3600 THEN 'within_hour' WHEN lag < 86400 THEN 'within_day' ELSE 'older' END AS lag_band,
    count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY ingest_date) AS share,
    count(DISTINCT txn_date) AS txn_dates, min(lag) AS min_lag_seconds, max(lag) AS max_lag_seconds
FROM (SELECT *, datediff('second', moment, local_ts) AS lag FROM messages WHERE NOT corrupt)
GROUP BY ingest_date, lag_band
