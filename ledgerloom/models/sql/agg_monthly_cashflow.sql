-- uses: silver
SELECT holder_id, year_month, bank_code, sum(earned)::DOUBLE AS income_month,
       sum(spent)::DOUBLE AS expense_month, count(*) AS movements_count,
       sum(moved)::BIGINT AS internal_transfer_count
FROM silver
GROUP BY ALL
