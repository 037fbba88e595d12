-- uses: silver
SELECT c.holder_id, c.row_hash AS credit_hash, c.bank_code AS credit_bank,
       c.transaction_date AS credit_date, c.earned::DOUBLE AS credit_amt,
       count(*) OVER of_credit AS candidates, d.row_hash AS debit_hash, d.bank_code AS debit_bank,
       (d.spent - c.earned)::DOUBLE AS shortfall,
       (c.transaction_date - d.transaction_date)::INT AS lag_days
FROM silver c JOIN silver d ON d.holder_id = c.holder_id AND d.bank_code <> c.bank_code
WHERE c.earned > 0 AND d.spent > 0 AND c.earned BETWEEN d.spent * 0.98 AND d.spent
  AND c.transaction_date BETWEEN d.transaction_date - 1 AND d.transaction_date + 14
WINDOW of_credit AS (PARTITION BY c.holder_id, c.row_hash)
QUALIFY row_number() OVER (of_credit ORDER BY d.spent, abs(lag_days), d.row_hash) = 1
