-- uses: raw_rows, movements
WITH landed AS (
    SELECT holder_id, bank_code, count(*) AS n,
           count(*) FILTER (is_filtered AND bank_code = 'itau') AS balance_rows,
           count(*) FILTER (is_filtered AND bank_code = 'bbva') AS blank_rows,
           count(*) FILTER (NOT is_filtered AND dates[1] IS NULL) AS undated_rows
    FROM raw_rows
    GROUP BY ALL
), surviving AS (
    SELECT holder_id, bank_code, count(*) AS kept, count(*) FILTER (debit + credit = 0) AS empty
    FROM movements
    GROUP BY ALL
)
SELECT holder_id, bank_code, n AS raw_rows, balance_rows, blank_rows, undated_rows,
       n - balance_rows - blank_rows - undated_rows - coalesce(kept, 0) AS repeated_rows,
       coalesce(kept, 0) AS kept_rows, coalesce(empty, 0) AS kept_without_amount
FROM landed LEFT JOIN surviving USING (holder_id, bank_code)
