-- uses: silver_months
SELECT holder_id, bank_code, year_month, n AS transactions, debits::DOUBLE AS total_debit_all,
       credits::DOUBLE AS total_credit_all, expense::DOUBLE AS total_expense,
       income::DOUBLE AS total_income, net::DOUBLE AS net_flow,
       transferred::DOUBLE AS internal_transfer_amt,
       CASE WHEN net > 10000 THEN 'DEBIT' WHEN net < -10000 THEN 'CREDIT' ELSE 'BALANCED' END
           AS flag
FROM silver_months
QUALIFY row_number() OVER (PARTITION BY holder_id, bank_code ORDER BY year_month DESC) <= 12
