-- uses: csv_lines
SELECT file_id, line_no, holder_id, v['fecha'] AS fecha, v['concepto'] AS concepto,
       v['referencia'] AS referencia, v['debito'] AS debito, v['credito'] AS credito,
       v['saldo'] AS saldo, file_path AS _sdc_filename, 'bbva_debito' AS _sdc_stream,
       TIMESTAMP '2025-07-01' AS _sdc_batched_at
FROM csv_lines
WHERE bank_code = 'bbva' AND is_sound AND v['fecha'] IS NOT NULL
