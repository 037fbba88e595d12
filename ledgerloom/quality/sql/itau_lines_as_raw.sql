SELECT * FROM itau_account_lines
