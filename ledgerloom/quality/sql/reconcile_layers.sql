-- uses: canonical, bronze_months, silver_months
WITH spans AS (
    SELECT holder_id, bank_code, strftime(unnest(generate_series(
        date_trunc('month', min(transaction_date)), max(transaction_date), INTERVAL 1 MONTH
    )), '%Y-%m') AS year_month
    FROM canonical
    GROUP BY holder_id, bank_code
)
SELECT holder_id, bank_code, year_month, coalesce(landed, 0) AS bronze_rows,
       coalesce(landed_debit, 0)::DOUBLE AS bronze_debit,
       coalesce(landed_credit, 0)::DOUBLE AS bronze_credit, coalesce(n, 0) AS silver_rows,
       coalesce(debits, 0)::DOUBLE AS silver_debit, coalesce(credits, 0)::DOUBLE AS silver_credit,
       coalesce(expense, 0)::DOUBLE AS silver_expense, coalesce(income, 0)::DOUBLE AS silver_income,
       n AS gold_rows, expense::DOUBLE AS gold_expense, income::DOUBLE AS gold_income,
       if(n IS NULL, 'NO_AGGREGATE', 'NO_SHIFT') AS verdict
FROM spans
LEFT JOIN bronze_months USING (holder_id, bank_code, year_month)
LEFT JOIN silver_months USING (holder_id, bank_code, year_month)
