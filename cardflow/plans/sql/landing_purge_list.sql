-- uses: entries, landed
WITH delayed AS (
    SELECT file_id, max(line_no) AS line_no FROM landed_lines
    WHERE file_id IN (
        SELECT arg_max(file_id, (modified_ms, file_id)) FROM entries WHERE discovered GROUP BY ingest_date
    )
    GROUP BY ALL
), stored AS (
    SELECT file_id, count(*) FILTER (NOT malformed) AS archived, count(*) FILTER (malformed) AS set_aside
    FROM landed ANTI JOIN delayed USING (file_id, line_no) WHERE discovered GROUP BY ALL
)
SELECT file_id, folder, path_suffix,
    CASE WHEN entry_type <> 'FILE' THEN 'not_file' WHEN ingest_date IS NULL THEN 'no_day'
        WHEN late THEN 'late' WHEN line_no IS NOT NULL THEN 'changed' ELSE 'purge' END AS verdict,
    coalesce(archived, 0) AS archived, coalesce(set_aside, 0) AS set_aside
FROM entries LEFT JOIN delayed USING (file_id) LEFT JOIN stored USING (file_id)
