-- uses: raw_rows
WITH cells AS (
    SELECT holder_id, bank_code, unnest(['debito', 'credito']) AS column_name,
           unnest([debito, credito]) AS cell, unnest(amounts[:2]) AS standard
    FROM raw_rows
), compared AS (
    SELECT *, replace(replace(cell, ' ', ''), ',', '.') AS packed,
           regexp_full_match(packed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND TRY_CAST(packed AS DECIMAL(18, 6)) IS NOT NULL AS has_strict,
           CASE WHEN coalesce(packed, '') = '' THEN 'blank'
                WHEN standard IS NULL AND NOT has_strict THEN 'unreadable'
                WHEN standard IS NULL THEN 'strict_only'
                WHEN cell LIKE '%.%,%' OR regexp_matches(trim(cell, ' '), ',\d{3}$') THEN 'suspect'
                WHEN NOT has_strict THEN 'standard_only'
                ELSE 'clean' END AS outcome
    FROM cells
)
SELECT bank_code, column_name, outcome, count(*) AS cells, count(DISTINCT holder_id) AS holders,
       min(cell) FILTER (outcome <> 'blank') AS example
FROM compared
GROUP BY ALL
