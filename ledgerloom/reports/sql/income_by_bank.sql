-- uses: silver
SELECT holder_id, year_month, bank_code, count(*) AS rows_count,
       sum(earned)::DOUBLE AS total_income,
       row_number() OVER (
           PARTITION BY holder_id, year_month ORDER BY sum(earned) DESC, bank_code
       )::INT AS bank_rank
FROM silver
WHERE earned > 0
GROUP BY holder_id, year_month, bank_code
