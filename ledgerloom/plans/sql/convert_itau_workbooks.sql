-- uses: plain_cells, pending_workbooks
SELECT *
FROM plain_cells
WHERE file_id IN (SELECT file_id FROM pending_workbooks WHERE status <> 'up_to_date')
