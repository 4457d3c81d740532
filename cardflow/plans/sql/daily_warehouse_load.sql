-- uses: loaded
SELECT * REPLACE (amount_usd::DOUBLE AS amount_usd, amount_vnd::DOUBLE AS amount_vnd) FROM loaded
