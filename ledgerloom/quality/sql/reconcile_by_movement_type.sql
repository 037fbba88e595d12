-- uses: silver
SELECT holder_id, bank_code, year_month, movement_type, count(*) AS cnt,
       sum(debit)::DOUBLE AS debit_total, sum(credit)::DOUBLE AS credit_total
FROM silver
GROUP BY ALL
