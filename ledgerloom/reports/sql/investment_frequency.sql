-- uses: itau
SELECT holder_id, description, count(*) AS freq, sum(debit)::DOUBLE AS total_debits,
       sum(credit)::DOUBLE AS total_credits
FROM itau
WHERE regexp_matches(lowered, 'inversion|letra|fondo|plazo|renta|rescate|vto|vencimiento')
GROUP BY ALL
