-- uses: silver
SELECT grain, period_label, coalesce(bank_code, 'all_banks') AS bank_scope,
       sum(earned)::DOUBLE AS income, sum(spent)::DOUBLE AS expense,
       sum(earned - spent)::DOUBLE AS net_amount, count(*) AS movements_count,
       sum(moved)::BIGINT AS internal_transfer_count, count(DISTINCT holder_id) AS holders
FROM (
    SELECT *, unnest(['month', 'quarter', 'semester', 'year', 'all']) AS grain,
           unnest([year_month, year_month[:4] || '-Q' || quarter(transaction_date),
                   year_month[:4] || '-S' || (month(transaction_date) + 5) // 6, year_month[:4],
                   'all']) AS period_label
    FROM silver
)
GROUP BY grain, period_label, ROLLUP (bank_code)
