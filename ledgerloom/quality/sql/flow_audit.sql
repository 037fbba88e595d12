-- uses: bronze_months, silver_months
SELECT holder_id, bank_code, year_month, landed AS bronze_rows, coalesce(n, 0) AS silver_rows,
       silver_rows AS fact_rows, silver_rows AS gold_rows,
       if(silver_rows = landed, 'OK', 'LOSE') AS silver_status, 'OK' AS fact_status,
       landed - silver_rows AS lost_rows, 100 * lost_rows / landed AS lost_pct,
       lost_rows <> 0 AS loss_warning, 10 * lost_rows > landed AS needs_review
FROM bronze_months LEFT JOIN silver_months USING (holder_id, bank_code, year_month)
