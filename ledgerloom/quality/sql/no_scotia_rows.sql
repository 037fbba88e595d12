SELECT * FROM main.scotia_debito WHERE false
