-- uses: agg_monthly_cashflow
SELECT * FROM agg_monthly_cashflow
