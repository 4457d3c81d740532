-- uses: messages
SELECT msg_partition, msg_offset, ingest_date, strftime(ingest_date, 'transactions_%d%m%Y') AS folder
FROM messages
