-- uses: itau_debits, itau_credits
SELECT * EXCLUDE (owner, debit_words, credit_words), (credit_date - debit_date)::INT AS cycle_days
FROM itau_debits LEFT JOIN itau_credits
  ON owner = holder_id AND credit > debit - 0.01 AND credit < debit + 0.01
 AND credit_date BETWEEN debit_date AND debit_date + 180
