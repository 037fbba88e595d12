-- uses: csv_lines, sheet_lines
SELECT holder_id, bank_code || '_debito' AS stream_name, count(DISTINCT file_id) AS files,
       count(*) AS records, count(v['fecha']) AS with_fecha,
       count(v[if(bank_code = 'scotia', 'descripcion', 'concepto')]) AS with_description,
       count(coalesce(v['debito'], v['credito'])) AS with_amount,
       count(v['saldo']) FILTER (bank_code <> 'scotia') AS with_saldo
FROM (
    SELECT holder_id, bank_code, file_id, v FROM csv_lines WHERE is_sound
    UNION ALL
    SELECT holder_id, 'itau', file_id, v FROM sheet_lines
)
GROUP BY ALL
