-- uses: itau_debits, itau_credits
SELECT * EXCLUDE (owner, debit_words, credit_words), (credit_date - debit_date)::INT AS cycle_days
FROM itau_debits LEFT JOIN itau_credits
  ON owner = holder_id AND credit BETWEEN debit * 0.90 AND debit * 1.10
 AND credit_date >= debit_date
WHERE regexp_matches(debit_words, 'inversion|letra|fondo|plazo')
