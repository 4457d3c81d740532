-- uses: entries
SELECT file_id, ingest_date, path_suffix, make_timestamptz(modified_ms * 1000) AS modified_at, size_bytes
FROM entries WHERE discovered
