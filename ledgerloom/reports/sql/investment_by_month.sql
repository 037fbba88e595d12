-- uses: movements
SELECT holder_id, bank_code, year_month, description, count(*) AS cnt,
       sum(debit + credit)::DOUBLE AS total_amt, sum(debit)::DOUBLE AS debit_amt,
       sum(credit)::DOUBLE AS credit_amt
FROM movements
WHERE regexp_matches(lowered, 'inversion|reten|rescate|plazo|fondo') OR lowered LIKE '%vto%letra%'
GROUP BY ALL
