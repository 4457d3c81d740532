-- uses: history
SELECT source_seq, coalesce(zip, 0) AS zip, coalesce(merchant_state, '') AS merchant_state,
    coalesce(errors, 'No') AS errors
FROM history
