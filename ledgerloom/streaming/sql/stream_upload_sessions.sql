-- uses: raw_rows
WITH gaps AS (
    SELECT *, ingested_at > lag(ingested_at) OVER (PARTITION BY holder_id ORDER BY ingested_at)
                  + INTERVAL 30 MINUTE AS after_pause
    FROM raw_rows
    WHERE ingested_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY holder_id ORDER BY ingested_at) AS n
    FROM gaps
)
SELECT holder_id, min(ingested_at) AS first_load, max(ingested_at) AS last_load,
       count(*) AS raw_rows, count(*) FILTER (bank_code = 'itau') AS itau_rows,
       count(*) FILTER (bank_code = 'scotia') AS scotia_rows,
       count(*) FILTER (bank_code = 'bbva') AS bbva_rows
FROM numbered
GROUP BY holder_id, n
