-- uses: itau_debits, itau_credits
-- The commission is rounded half up by whole-number division of millionths.
SELECT * EXCLUDE (owner, debit, credit, debit_words, credit_words),
       (credit_date - debit_date)::INT AS cycle_days,
       ((abs(credit - debit) * 1000000)::HUGEINT * 20000 // (debit * 1000000)::HUGEINT + 1)
           // 2 / 100 AS commission_pct
FROM itau_debits JOIN itau_credits
  ON owner = holder_id AND credit BETWEEN debit * 0.95 AND debit * 1.05
 AND credit_date BETWEEN debit_date + 150 AND debit_date + 210
