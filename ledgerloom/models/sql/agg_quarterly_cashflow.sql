-- uses: silver
SELECT holder_id, year_month[:4] AS year, quarter(transaction_date)::INT AS quarter,
       year_month[:4] || '-Q' || quarter(transaction_date) AS year_quarter, bank_code,
       sum(earned)::DOUBLE AS income_quarter, sum(spent)::DOUBLE AS expense_quarter,
       count(*) AS movements_count, sum(moved)::BIGINT AS internal_transfer_count
FROM silver
GROUP BY ALL
