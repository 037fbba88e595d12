-- uses: sheet_lines
SELECT file_id, line_no, holder_id, v['fecha'] AS fecha, v['concepto'] AS concepto,
       v['referencia'] AS referencia, v['debito'] AS debito, v['credito'] AS credito,
       v['saldo'] AS saldo,
       'data/itau/debito/debito_xlsx/' || split_part(file_path, '/', 5) || 'x' AS _sdc_filename,
       'itau_debito' AS _sdc_stream, TIMESTAMP '2025-07-01' AS _sdc_batched_at
FROM sheet_lines
WHERE NOT regexp_matches(coalesce(v['concepto'], ''), 'SALDO (ANTERIOR|FINAL)$')
