-- uses: silver
SELECT holder_id, year_month[:4] AS year, bank_code, sum(earned)::DOUBLE AS income_year,
       sum(spent)::DOUBLE AS expense_year, count(*) AS movements_count,
       sum(moved)::BIGINT AS internal_transfer_count
FROM silver
GROUP BY ALL
