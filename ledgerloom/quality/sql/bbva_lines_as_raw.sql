SELECT * FROM bbva_account_lines
