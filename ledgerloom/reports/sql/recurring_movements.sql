-- uses: silver
WITH numbered AS (
    SELECT *, max(year_month) OVER (PARTITION BY holder_id, bank_code) AS latest,
           year(transaction_date) * 12 + month(transaction_date) - dense_rank() OVER (
               PARTITION BY holder_id, bank_code, movement_type, description ORDER BY year_month
           ) AS run
    FROM silver
)
SELECT holder_id, bank_code, movement_type, description, min(year_month) AS first_month,
       max(year_month) AS last_month, count(DISTINCT year_month)::INT AS run_months,
       count(*) AS movements, sum(earned + spent)::DOUBLE AS total_amount,
       total_amount / run_months AS monthly_mean, last_month = latest AS is_current
FROM numbered
WHERE moved = 0 AND description IS NOT NULL
GROUP BY holder_id, bank_code, movement_type, description, run, latest
HAVING run_months >= 6
