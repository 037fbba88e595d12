-- uses: movements
SELECT d.holder_id, d.row_hash AS debit_hash, c.row_hash AS credit_hash,
       d.bank_code AS debit_bank, c.bank_code AS credit_bank,
       d.transaction_date AS debit_date, c.transaction_date AS credit_date,
       round(d.debit, 2) AS amount, (credit_date - debit_date)::INT AS lag_days
FROM movements d
JOIN movements c ON c.holder_id = d.holder_id AND round(c.credit, 2) = round(d.debit, 2)
WHERE d.debit > 0 AND c.credit > 0 AND debit_bank <> credit_bank AND lag_days BETWEEN 0 AND 7
