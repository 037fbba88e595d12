-- uses: plain_cells
-- Every row below the header of each statement sheet, with its values by column name.
WITH chosen AS (
    SELECT *, list_position([s.sheet_name FOR s IN sheets], 'Estado de Cuenta') AS sheet_no
    FROM itau_workbooks
    WHERE regexp_full_match(file_path, 'data/itau/debito/debito_xls/[^/]+\.xls')
), below_header AS (
    SELECT file_id, holder_id, file_path, sheet_no,
           unnest(generate_series(8, len(sheets[sheet_no].grid)))::INT AS row_no
    FROM chosen
), titles AS (
    SELECT file_id, sheet_no, replace(lower(trim(cell_text, ' ')), ' ', '_') AS name,
           min(col_no) AS col_no
    FROM plain_cells
    WHERE row_no = 7 AND cell_text IS NOT NULL
    GROUP BY ALL
), filled AS (
    SELECT file_id, sheet_no, row_no, map_from_entries(list((name, nullif(cell_text, '')))) AS v
    FROM plain_cells JOIN titles USING (file_id, sheet_no, col_no)
    GROUP BY ALL
)
SELECT file_id, row_no AS line_no, holder_id, file_path, v
FROM below_header LEFT JOIN filled USING (file_id, sheet_no, row_no)
