-- uses: itau, monthly_imbalance
SELECT h.holder_id, '2024-05' AS year_month, transactions IS NOT NULL AS in_report, transactions,
       total_expense, total_income, net_flow, internal_transfer_amt, total_debit_all,
       total_credit_all
FROM (SELECT DISTINCT holder_id FROM itau) h
LEFT JOIN monthly_imbalance m
  ON m.holder_id = h.holder_id AND m.bank_code = 'itau' AND m.year_month = '2024-05'
