-- uses: movements
SELECT keyword_set, description, count(*) AS movements, count(DISTINCT holder_id) AS holders
FROM movements JOIN (VALUES
    ('concepts', 'inversion|reten|rescate|plazo|fondo|renta'),
    ('cycle_debit', 'let|inversion'),
    ('cycle_credit', 'let|inversion|cambios'),
    ('frequency', 'inversion|letra|fondo|plazo|renta|rescate|vto|vencimiento'),
    ('open_ended', 'inversion|letra|fondo|plazo'),
    ('monthly', 'inversion|reten|rescate|plazo|fondo|vto%letra')
) AS sets(keyword_set, words)
  ON list_bool_or([lowered LIKE '%' || w || '%' FOR w IN string_split(words, '|')])
  OR keyword_set = 'cycle_debit' AND starts_with(description, 'DEB. VARIOS')
GROUP BY ALL
