-- uses: raw_rows
SELECT bank_code, raw_text, amount::DOUBLE AS amount, count(*) AS occurrences
FROM (
    SELECT bank_code, unnest([debito, credito, saldo]) AS raw_text, unnest(amounts) AS amount
    FROM raw_rows
)
WHERE raw_text IS NOT NULL
GROUP BY ALL
