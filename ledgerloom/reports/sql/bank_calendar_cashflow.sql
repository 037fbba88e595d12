-- uses: silver, dim_date
WITH bank_days AS (
    SELECT date_value AS transaction_date, year_semester, is_weekend,
           unnest(['bbva', 'itau', 'scotia']) AS bank_code,
           unnest(['Banco BBVA', 'Banco Itaú', 'Scotiabank']) AS bank_name
    FROM dim_date
)
SELECT bank_code, bank_name, year_semester, is_weekend,
       count(DISTINCT transaction_date) AS calendar_days, count(row_hash) AS movements_count,
       coalesce(sum(earned), 0)::DOUBLE AS income, coalesce(sum(spent), 0)::DOUBLE AS expense,
       expense / calendar_days AS expense_per_day
FROM bank_days LEFT JOIN silver USING (bank_code, transaction_date)
GROUP BY 1, 2, 3, 4
