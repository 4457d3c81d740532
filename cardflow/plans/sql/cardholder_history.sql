-- uses: holders
WITH daily AS (
    SELECT *, (home_city, home_state, income_usd, credit_score) AS tracked FROM holders
    QUALIFY holder_row_id = max(holder_row_id) OVER (PARTITION BY user_id, exported_on)
), changes AS (
    FROM daily
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY exported_on)
)
SELECT user_id, (row_number() OVER by_day)::INT AS version_no, exported_on AS valid_from,
    lead(exported_on) OVER by_day AS valid_to, lead(exported_on) OVER by_day IS NULL AS is_current,
    home_city, home_state, income_usd::DOUBLE AS income_usd, credit_score
FROM changes
WINDOW by_day AS (PARTITION BY user_id ORDER BY exported_on)
