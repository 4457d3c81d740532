-- uses: history
WITH traits AS (
    SELECT date_trunc('month', txn_date)::DATE AS month_start,
        unnest(['hour', 'channel', 'error', 'place', 'size']) AS trait,
        unnest([
            clock[:2], lower(trim(use_chip, ' ')), lower(trim(errors, ' ')),
            concat(merchant_state IS NULL, zip IS NULL), floor(ln(1 + if(usd > 0, usd, NULL)))::VARCHAR
        ]) AS reading
    FROM history WHERE txn_date IS NOT NULL
), counts AS (
    SELECT month_start, trait, coalesce(reading, '') AS value, count(*) AS n FROM traits GROUP BY ALL
), shares AS (
    SELECT month_start, trait, coalesce(now.n, 0) AS a, coalesce(earlier.n, 0) AS b,
        (a + 0.5)::DOUBLE / sum(a + 0.5) OVER month AS p, (b + 0.5)::DOUBLE / sum(b + 0.5) OVER month AS q
    FROM counts AS now
    FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM counts) AS earlier
        USING (month_start, trait, value)
    WINDOW month AS (PARTITION BY month_start, trait)
)
SELECT month_start, trait, sum(a)::BIGINT AS txn_count, sum(b)::BIGINT AS previous_count,
    sum((p - q) * ln(p / q)) AS stability_index
FROM shares GROUP BY month_start, trait HAVING sum(a) > 0 AND sum(b) > 0
