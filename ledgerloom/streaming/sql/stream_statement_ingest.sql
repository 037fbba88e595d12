-- uses: csv_lines
SELECT file_id, f.holder_id, f.file_path, split_part(f.file_path, '/', 2) AS bank_code,
       count(*) FILTER (is_sound AND NOT is_blank) AS loaded_rows,
       count(*) FILTER (NOT is_sound) AS quarantined_lines,
       count(*) FILTER (is_sound AND is_blank) AS filtered_rows
FROM statement_files f
LEFT JOIN (
    SELECT file_id, is_sound, bank_code = 'bbva' AND v['fecha'] IS NULL AS is_blank FROM csv_lines
) USING (file_id)
WHERE regexp_full_match(f.file_path, 'data/(scotia|bbva)/debito/[^/]+\.csv')
GROUP BY ALL
