-- uses: pairs
SELECT * REPLACE (amount::DOUBLE AS amount) FROM pairs
