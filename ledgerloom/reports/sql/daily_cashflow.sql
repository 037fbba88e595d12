-- uses: silver
WITH spans AS (
    SELECT holder_id, unnest(generate_series(
        min(silver.transaction_date), max(silver.transaction_date), INTERVAL 1 DAY
    ))::DATE AS transaction_date
    FROM silver
    GROUP BY holder_id
), days AS (
    SELECT holder_id, transaction_date AS date_value, coalesce(sum(earned), 0) AS got,
           coalesce(sum(spent), 0) AS paid
    FROM spans LEFT JOIN silver USING (holder_id, transaction_date)
    GROUP BY ALL
)
SELECT holder_id, date_value, got::DOUBLE AS income, paid::DOUBLE AS expense,
       (sum(got - paid) OVER by_day)::DOUBLE AS running_net,
       (sum(paid) OVER (by_day ROWS 29 PRECEDING))::DOUBLE AS expense_30d
FROM days
WINDOW by_day AS (PARTITION BY holder_id ORDER BY date_value)
