-- Every cell of every landed workbook as a plain value.
WITH by_sheet AS (
    SELECT * EXCLUDE (sheets), unnest(sheets) AS sheet,
           generate_subscripts(sheets, 1)::INT AS sheet_no
    FROM itau_workbooks
    WHERE regexp_full_match(file_path, 'data/itau/debito/debito_xls/[^/]+\.xls')
), by_row AS (
    SELECT * EXCLUDE (sheet), sheet.sheet_name[:31] AS sheet_name, unnest(sheet.grid) AS cells,
           generate_subscripts(sheet.grid, 1)::INT AS row_no
    FROM by_sheet
), by_cell AS (
    SELECT * EXCLUDE (cells), unnest(cells) AS c, generate_subscripts(cells, 1)::INT AS col_no
    FROM by_row
), typed AS (
    SELECT *, TRY_CAST(c.num::VARCHAR AS DECIMAL(22, 6)) AS exact,
           if(date_mode = 1, TIMESTAMP '1904-01-01', TIMESTAMP '1899-12-30')
               + to_seconds(round(if(abs(c.num) < 1e7, c.num, NULL) * 86400)::BIGINT) AS moment,
           CASE WHEN c.kind = 'text' AND c.txt IS NOT NULL THEN 'text'
                WHEN c.num IS NULL OR isnan(c.num) OR abs(c.num) >= 1e15 THEN 'null'
                WHEN c.kind = 'number' THEN if(exact = trunc(exact), 'integer', 'decimal')
                WHEN c.kind = 'boolean' THEN 'boolean'
                WHEN c.kind = 'date' AND year(moment) BETWEEN 1 AND 9999
                    THEN if(moment = moment::DATE, 'date', 'datetime')
                ELSE 'null' END AS value_type
    FROM by_cell
)
SELECT file_id, sheet_no, row_no, col_no, sheet_name, value_type,
       CASE value_type
           WHEN 'text' THEN c.txt
           WHEN 'integer' THEN exact::BIGINT::VARCHAR
           WHEN 'decimal' THEN rtrim(exact::VARCHAR, '0')
           WHEN 'boolean' THEN if(c.num = 0, 'false', 'true')
           WHEN 'date' THEN moment::DATE::VARCHAR
           WHEN 'datetime' THEN moment::VARCHAR
       END AS cell_text
FROM typed
