-- uses: raw_rows
-- The stated balances and the totals of each delivered Itaú statement.
SELECT holder_id, source_file, ingested_at,
       if(count(DISTINCT opening) = 1, min(opening), NULL) AS opened,
       if(count(DISTINCT closing) = 1, min(closing), NULL) AS closed,
       count(*) FILTER (NOT is_filtered) AS movement_rows,
       coalesce(sum(abs(amounts[1])) FILTER (NOT is_filtered), 0) AS paid,
       coalesce(sum(abs(amounts[2])) FILTER (NOT is_filtered), 0) AS received
FROM (
    SELECT *, if(description LIKE '%SALDO ANTERIOR', amounts[3], NULL) AS opening,
           if(description LIKE '%SALDO FINAL', amounts[3], NULL) AS closing
    FROM raw_rows
)
WHERE bank_code = 'itau' AND source_file IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY ALL
