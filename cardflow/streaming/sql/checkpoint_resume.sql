-- uses: curated
WITH spans AS (
    SELECT msg_partition, min(msg_offset) + max(msg_offset) AS ends FROM pos_messages GROUP BY ALL
)
SELECT msg_partition, msg_offset, if(2 * msg_offset <= ends, 1, 2) AS landed_by_run, 1::BIGINT AS copies
FROM curated JOIN spans USING (msg_partition)
