WITH declared AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('itau_debito', ['fecha', 'concepto', 'referencia', 'debito', 'credito', 'saldo']),
        ('bbva_debito', ['fecha', 'concepto', 'referencia', 'debito', 'credito', 'saldo']),
        ('scotia_debito',
         ['suc', 'fecha', 'fecha_valor', 'descripcion', 'comprobante', 'debito', 'credito'])
    ) AS t(table_name, names)
), cells AS (
    SELECT 'itau_debito' AS table_name, column_name, cell
    FROM itau_debito UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (fecha, concepto, referencia, debito, credito, saldo))
    UNION ALL
    SELECT 'bbva_debito', column_name, cell
    FROM bbva_debito UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (fecha, concepto, referencia, debito, credito, saldo))
    UNION ALL
    SELECT 'scotia_debito', column_name, cell
    FROM scotia_debito UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (suc, fecha, fecha_valor, descripcion, comprobante,
                                  debito, credito))
), counted AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0)::BIGINT AS blank_rows,
       count(cell) AS distinct_values, max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_rows
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
