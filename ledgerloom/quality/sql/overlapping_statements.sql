-- uses: canonical
WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY holder_id, bank_code, source_file) AS size
    FROM (SELECT DISTINCT holder_id, bank_code, source_file, row_hash, transaction_date
          FROM canonical)
)
SELECT holder_id, bank_code, a.source_file AS file_a, b.source_file AS file_b,
       count(*) AS shared_movements, a.size AS movements_a, b.size AS movements_b,
       min(a.transaction_date) AS first_date, max(a.transaction_date) AS last_date,
       count(*) = least(a.size, b.size) AS is_contained
FROM carried a JOIN carried b USING (holder_id, bank_code, row_hash)
WHERE a.source_file < b.source_file
GROUP BY holder_id, bank_code, a.source_file, b.source_file, a.size, b.size
