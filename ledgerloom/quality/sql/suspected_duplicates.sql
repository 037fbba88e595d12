-- uses: movements
WITH cleaned AS (
    SELECT *, [
        trim(regexp_replace(
            translate(coalesce(t, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[ \xA0]+', ' ', 'g'), ' ')
        FOR t IN [description, reference_number]
    ] AS texts
    FROM movements
)
SELECT holder_id, min(row_hash) AS first_hash, bank_code, transaction_date,
       texts[1] AS clean_description, count(*) AS movements,
       (sum(debit) - debit)::DOUBLE AS excess_debit, (sum(credit) - credit)::DOUBLE AS excess_credit
FROM cleaned
GROUP BY holder_id, bank_code, transaction_date, debit, credit, texts
HAVING count(*) > 1
