-- uses: holder_months
SELECT holder_id, count(*) AS months_included, min(year_month) AS start_month,
       max(year_month) AS end_month, sum(income)::DOUBLE AS total_income,
       sum(expense)::DOUBLE AS total_expense, sum(income - expense)::DOUBLE AS net_amount,
       sum(n)::BIGINT AS total_movements, sum(transfers)::BIGINT AS total_transfers,
       if(abs(net_amount) <= 1000, 'Balanced', if(net_amount > 0, 'Surplus', 'Deficit')) AS status
FROM holder_months
WHERE recency <= 12
GROUP BY holder_id
