-- uses: raw_rows
SELECT raw_text, parsed_date, count(*) AS occurrences
FROM (SELECT unnest([fecha, fecha_valor]) AS raw_text, unnest(dates) AS parsed_date FROM raw_rows)
WHERE raw_text IS NOT NULL
GROUP BY ALL
