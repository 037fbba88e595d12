-- uses: pairs
WITH RECURSIVE links AS (
    SELECT holder_id, debit_hash AS row_hash, credit_hash AS other, 'debit' AS side FROM pairs
    UNION ALL
    SELECT holder_id, credit_hash, debit_hash, 'credit' FROM pairs
), reach AS (
    SELECT holder_id, row_hash, row_hash AS reached FROM links
    UNION
    SELECT r.holder_id, r.row_hash, l.other
    FROM reach r JOIN links l ON l.holder_id = r.holder_id AND l.row_hash = r.reached
), members AS (
    SELECT holder_id, row_hash, min(reached) AS group_hash FROM reach GROUP BY ALL
), sizes AS (
    SELECT holder_id, group_hash, count(DISTINCT row_hash) AS group_size,
           count(DISTINCT row_hash) FILTER (side = 'debit') AS group_debits,
           count(DISTINCT row_hash) FILTER (side = 'credit') AS group_credits
    FROM members JOIN links USING (holder_id, row_hash)
    GROUP BY ALL
)
SELECT *, group_size > 2 AS is_ambiguous FROM members JOIN sizes USING (holder_id, group_hash)
