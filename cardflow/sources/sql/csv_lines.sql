-- The lines of the exports and the landed files, split into cells; null if a quote is left open.
SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
    if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
    FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
] END AS cells
FROM (
    SELECT 'landed' AS kind, * FROM landed_lines
    UNION ALL
    SELECT 'export', * FROM export_lines
)
