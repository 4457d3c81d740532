-- uses: curated
WITH spans AS (
    SELECT msg_partition, min(msg_offset) + max(msg_offset) AS ends FROM pos_messages GROUP BY ALL
)
SELECT ingest_date, msg_partition, count(*) FILTER (2 * msg_offset <= ends) AS first_run_rows,
    count(*) FILTER (2 * msg_offset > ends) AS second_run_rows, 0::BIGINT AS third_run_rows,
    count(*) AS landed_rows, count(*) AS distinct_offsets, coalesce(sum(vnd), 0)::DOUBLE AS total_vnd
FROM curated JOIN spans USING (msg_partition)
GROUP BY ingest_date, msg_partition
