-- All columns but the length of the formatted text.
WITH gathered AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS transcript,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS answers
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
          FROM conversations)
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256,
    length(answers) AS loss_chars, sha256(answers) AS loss_sha256
FROM gathered
