-- uses: itau
SELECT holder_id, row_hash AS debit_hash, transaction_date AS debit_date, description AS debit_desc,
       debit::DOUBLE AS debit_amt, debit, lowered AS debit_words
FROM itau
WHERE debit > 0
