-- The counts and the base rules; the likelihood ratio depends on Spark's hash.
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, start FROM docs, generate_series(1, len(words) - 2) AS starts(start)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 2]) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
