-- uses: holder_months
SELECT holder_id, year_month, income::DOUBLE AS income_month, expense::DOUBLE AS expense_month,
       (income - expense)::DOUBLE AS net_amount, n AS movements_count,
       transfers AS internal_transfer_count,
       if(abs(net_amount) <= 1000, 'Balanced', if(net_amount > 0, 'Surplus', 'Deficit')) AS status
FROM holder_months
WHERE recency <= 12
