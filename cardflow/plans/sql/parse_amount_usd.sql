-- uses: history
SELECT source_seq, amount, usd::DOUBLE AS amount_usd FROM history
