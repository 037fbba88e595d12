-- uses: holder_months, silver_before_2025
WITH published AS (
    SELECT holder_id, year_month, sum(earned) AS income, sum(spent) AS expense, count(*) AS n,
           sum(moved)::BIGINT AS transfers
    FROM silver_before_2025
    GROUP BY ALL
)
SELECT holder_id, year_month, if(o.n IS NULL, 'added', 'restated') AS change_kind,
       m.income::DOUBLE AS income_month, m.expense::DOUBLE AS expense_month, m.n AS movements_count,
       m.transfers AS internal_transfer_count, o.income::DOUBLE AS old_income_month,
       o.expense::DOUBLE AS old_expense_month, o.n AS old_movements_count,
       o.transfers AS old_internal_transfer_count
FROM holder_months m LEFT JOIN published o USING (holder_id, year_month)
WHERE o.n IS NULL OR m.income <> o.income OR m.expense <> o.expense OR m.n <> o.n
   OR m.transfers <> o.transfers
