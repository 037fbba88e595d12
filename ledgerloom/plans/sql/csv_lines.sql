-- Every line after the header of the two banks' CSV files, with its values by column name.
WITH files AS (
    SELECT file_id, holder_id, file_path, split_part(file_path, '/', 2) AS bank_code,
           if(bank_code = 'bbva', 6, 1) AS header_no,
           string_split(replace(regexp_replace(content, '^\x{FEFF}', ''), e'\r\n', e'\n'), e'\n')
               AS pieces
    FROM statement_files
    WHERE regexp_full_match(file_path, 'data/(scotia|bbva)/debito/[^/]+\.csv')
), lines AS (
    SELECT * EXCLUDE (pieces), len(pieces) AS last_no, unnest(pieces) AS line,
           generate_subscripts(pieces, 1)::INT AS line_no
    FROM files
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM lines
    WHERE line_no < last_no OR line <> ''
), named AS (
    SELECT l.*, [replace(lower(trim(t, ' ')), ' ', '_') FOR t IN h.fields] AS names
    FROM split l JOIN split h ON h.file_id = l.file_id AND h.line_no = h.header_no
    WHERE l.line_no > l.header_no
)
SELECT file_id, line_no, holder_id, file_path, bank_code,
       names IS NOT NULL AND (line = '' OR len(fields) IS NOT DISTINCT FROM len(names)) AS is_sound,
       map_from_entries([
           (n, nullif(fields[list_position(names, n)], '')) FOR n IN list_distinct(names)
       ]) AS v
FROM named
