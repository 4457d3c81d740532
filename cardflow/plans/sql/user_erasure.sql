-- uses: csv_lines, landed
WITH headers AS (
    SELECT file_id, list_position(cells, 'User') AS place
    FROM csv_lines WHERE kind = 'landed' AND line_no = 0
), owners AS (
    SELECT 'warehouse' AS store, user_id FROM warehouse_transactions
    UNION ALL SELECT 'warehouse', user_id FROM landed WHERE discovered AND fits
    UNION ALL SELECT 'archive', user_id FROM landed WHERE discovered AND NOT malformed
    UNION ALL SELECT 'quarantine', if(malformed, try_cast(regexp_extract(
            replace(string_split(line_text, ',')[place], '"', ''), '^[+-]?\d+$') AS BIGINT), user_id)
        FROM landed LEFT JOIN headers USING (file_id) WHERE discovered AND NOT fits
    UNION ALL SELECT 'users', user_id FROM cardholders
    UNION ALL SELECT 'cards', user_id FROM payment_cards
)
SELECT *, if(requested, 0, rows_before) AS rows_after FROM (
    SELECT store, user_id, (user_id IN (SELECT user_id FROM erasure_requests)) IS TRUE AS requested,
        count(*) AS rows_before
    FROM owners GROUP BY ALL
)
