-- uses: itau
-- Every row as a credit, of 0 if it has none.
SELECT holder_id AS owner, row_hash AS credit_hash, transaction_date AS credit_date,
       description AS credit_desc, credit::DOUBLE AS credit_amt, credit, lowered AS credit_words
FROM itau
