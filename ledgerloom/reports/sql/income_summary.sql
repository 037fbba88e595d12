-- uses: silver
SELECT holder_id, year_month, count(*) AS income_rows, sum(earned)::DOUBLE AS total_income,
       count(DISTINCT bank_code) AS banks, count(DISTINCT description) AS descriptions
FROM silver
WHERE earned > 0
GROUP BY ALL
