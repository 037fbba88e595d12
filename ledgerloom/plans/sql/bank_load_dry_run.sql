-- uses: (months_after_scotia_load), (exact_months)
SELECT holder_id, year_month, bank_code,
       CASE WHEN o.n IS NULL THEN 'added' WHEN m.n IS NULL THEN 'removed' ELSE 'restated' END
           AS change_kind,
       m.income::DOUBLE AS income_month, m.expense::DOUBLE AS expense_month, m.n AS movements_count,
       m.transfers AS internal_transfer_count, o.income::DOUBLE AS old_income_month,
       o.expense::DOUBLE AS old_expense_month, o.n AS old_movements_count,
       o.transfers AS old_internal_transfer_count
FROM months_after_scotia_load m FULL JOIN exact_months o USING (holder_id, year_month, bank_code)
WHERE m.n IS DISTINCT FROM o.n OR m.income <> o.income OR m.expense <> o.expense
   OR m.transfers <> o.transfers
