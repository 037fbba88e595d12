-- uses: load_scotia_statements AS scotia_debito, exact_months
SELECT * FROM exact_months
