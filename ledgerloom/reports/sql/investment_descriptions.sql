-- uses: itau
SELECT DISTINCT holder_id, description
FROM itau
WHERE regexp_matches(lowered, 'inversion|reten|rescate|plazo|fondo|renta')
