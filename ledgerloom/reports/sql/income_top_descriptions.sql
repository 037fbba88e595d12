-- uses: silver
SELECT holder_id, year_month, row_number() OVER (
           PARTITION BY holder_id, year_month ORDER BY sum(earned) DESC, description NULLS LAST
       )::INT AS income_rank,
       description, count(*) AS rows_count, sum(earned)::DOUBLE AS total_income
FROM silver
WHERE earned > 0
GROUP BY holder_id, year_month, description
QUALIFY income_rank <= 10
