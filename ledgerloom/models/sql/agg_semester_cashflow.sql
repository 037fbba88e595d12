-- uses: silver
SELECT holder_id, year_month[:4] AS year, half AS semester,
       year_month[:4] || '-S' || half AS year_semester, bank_code,
       sum(earned)::DOUBLE AS income_semester, sum(spent)::DOUBLE AS expense_semester,
       count(*) AS movements_count, sum(moved)::BIGINT AS internal_transfer_count
FROM (SELECT *, ((month(transaction_date) + 5) // 6)::INT AS half FROM silver)
GROUP BY ALL
