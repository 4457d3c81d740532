-- The listing with each entry's folder day, and whether it is a discovered or a late file.
SELECT *,
    try_strptime(regexp_extract(folder, '^transactions_(\d{8})$', 1), '%d%m%Y')::DATE AS ingest_date,
    (epoch_ms(modified_ms) + INTERVAL 7 HOUR)::DATE AS modified_on,
    (entry_type = 'FILE' AND modified_on = ingest_date) IS TRUE AS discovered,
    (entry_type = 'FILE' AND modified_on <> ingest_date) IS TRUE AS late
FROM landed_files
