-- uses: load_itau_statements AS itau_debito, load_scotia_statements AS scotia_debito
-- uses: load_bbva_statements AS bbva_debito, agg_monthly_cashflow
SELECT * FROM agg_monthly_cashflow
