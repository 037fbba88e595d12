-- uses: csv_lines
SELECT file_id, line_no, holder_id, v['suc'] AS suc, v['fecha'] AS fecha,
       v['fecha_valor'] AS fecha_valor, v['descripcion'] AS descripcion,
       v['comprobante'] AS comprobante, v['debito'] AS debito, v['credito'] AS credito,
       file_path AS _sdc_filename, 'scotia_debito' AS _sdc_stream,
       TIMESTAMP '2025-07-01' AS _sdc_batched_at
FROM csv_lines
WHERE bank_code = 'scotia' AND is_sound
