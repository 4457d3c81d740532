-- uses: csv_lines, csv_records
WITH files AS (
    SELECT file_id, line_no IS NOT NULL AS has_header, if(has_header, coalesce(cells, []), NULL) AS names, [
        'User', 'Card', 'Year', 'Month', 'Day', 'Time', 'Amount', 'Use Chip', 'Merchant Name',
        'Merchant City', 'Merchant State', 'Zip', 'MCC', 'Errors?', 'Is Fraud?', 'Amount_VND', 'Date'
    ] AS standard
    FROM landed_files LEFT JOIN (FROM csv_lines WHERE kind = 'landed' AND line_no = 0) USING (file_id)
    WHERE entry_type = 'FILE'
)
SELECT file_id, count(line_no) AS records, count(*) FILTER (malformed) AS malformed,
    min(line_no) FILTER (malformed) AS first_malformed_line, has_header,
    array_to_string(list_sort([name FOR name IN standard IF name NOT IN names]), ',')
        || if(has_header, '', NULL) AS absent_columns,
    array_to_string(list_sort([name FOR name IN list_distinct(names) IF name NOT IN standard]), ',')
        AS extra_columns,
    (names = standard) IS TRUE AS standard_header
FROM files LEFT JOIN (FROM csv_records WHERE kind = 'landed') USING (file_id)
GROUP BY file_id, has_header, names, standard
