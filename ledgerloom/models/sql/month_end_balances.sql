-- uses: month_ends
SELECT * REPLACE (balance::DOUBLE AS balance, balance_change::DOUBLE AS balance_change)
FROM month_ends
