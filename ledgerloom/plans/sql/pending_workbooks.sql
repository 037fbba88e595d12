SELECT file_id, holder_id, file_path, modified_at, max(written_at) AS last_written_at,
       CASE WHEN last_written_at IS NULL THEN 'new'
            WHEN modified_at > last_written_at THEN 'changed'
            ELSE 'up_to_date' END AS status
FROM itau_workbooks LEFT JOIN conversion_log USING (file_id)
WHERE regexp_full_match(file_path, 'data/itau/debito/debito_xls/[^/]+\.xls')
GROUP BY file_id, holder_id, file_path, modified_at
