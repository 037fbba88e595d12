-- uses: itau_debits, itau_credits
SELECT * EXCLUDE (owner, debit_words, credit_words), (credit_date - debit_date)::INT AS cycle_days
FROM itau_debits LEFT JOIN itau_credits
  ON owner = holder_id AND credit BETWEEN debit * 0.85 AND debit * 1.15
 AND credit_date BETWEEN debit_date + 150 AND debit_date + 210
 AND regexp_matches(credit_words, 'let|inversion|cambios')
WHERE regexp_matches(debit_words, 'let|inversion') OR starts_with(debit_desc, 'DEB. VARIOS')
