-- uses: canonical
WITH stated AS (
    SELECT DISTINCT holder_id, bank_code, source_file, ingested_at, row_hash,
           balance_amount AS reached,
           balance_amount + coalesce(debit_amount, 0) - coalesce(credit_amount, 0) AS left_from
    FROM canonical
    WHERE balance_amount IS NOT NULL
), starts AS (
    SELECT holder_id, bank_code, source_file, ingested_at, count(*) - 1 AS breaks
    FROM (
        SELECT * EXCLUDE (row_hash, reached) FROM stated
        EXCEPT ALL
        SELECT * EXCLUDE (row_hash, left_from) FROM stated
    )
    GROUP BY ALL
)
SELECT holder_id, bank_code, source_file, ingested_at, count(*) AS lines, breaks
FROM stated JOIN starts USING (holder_id, bank_code, source_file, ingested_at)
WHERE breaks > 0
GROUP BY ALL
