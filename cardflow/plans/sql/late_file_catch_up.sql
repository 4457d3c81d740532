-- uses: entries, landed
SELECT entries.ingest_date, count(DISTINCT file_id) FILTER (entries.late) AS late_files,
    count(*) FILTER (NOT malformed AND entries.discovered) AS archived_before,
    count(*) FILTER (NOT malformed) AS archived_after,
    count(*) FILTER (fits AND entries.discovered) AS loaded_before,
    count(*) FILTER (fits) AS loaded_after,
    coalesce(sum(amount_usd) FILTER (fits AND entries.late), 0)::DOUBLE AS late_usd
FROM entries LEFT JOIN landed USING (file_id)
WHERE entries.discovered OR entries.late
GROUP BY ALL
