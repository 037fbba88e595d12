-- uses: itau_lines_as_raw AS itau_debito, bbva_lines_as_raw AS bbva_debito
-- uses: no_scotia_rows AS scotia_debito, silver, month_ends
WITH changes AS (
    SELECT holder_id, bank_code, year_month, count(*) AS accounts,
           if(count(balance_change) = count(*), sum(balance_change), NULL) AS change
    FROM month_ends
    GROUP BY holder_id, bank_code, year_month
), compared AS (
    SELECT holder_id, bank_code, year_month, accounts, change, coalesce(sum(earned), 0) AS inflow,
           coalesce(sum(spent), 0) AS outflow, coalesce(sum(moved * (credit - debit)), 0) AS shifted
    FROM changes LEFT JOIN silver USING (holder_id, bank_code, year_month)
    GROUP BY holder_id, bank_code, year_month, accounts, change
)
SELECT holder_id, bank_code, year_month, accounts, change::DOUBLE AS balance_change,
       inflow::DOUBLE AS income, outflow::DOUBLE AS expense, shifted::DOUBLE AS transfer_net,
       (change - inflow + outflow - shifted)::DOUBLE AS unexplained,
       CASE WHEN change IS NULL THEN 'INCOMPLETE'
            WHEN abs(change - inflow + outflow - shifted) < 0.01 THEN 'OK'
            ELSE 'MISMATCH' END AS status
FROM compared
