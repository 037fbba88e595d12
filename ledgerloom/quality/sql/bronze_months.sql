-- uses: raw_rows
SELECT holder_id, bank_code, coalesce(strftime(dates[1], '%Y-%m'), 'undated') AS year_month,
       count(*) AS landed, sum(amounts[1]) AS landed_debit, sum(amounts[2]) AS landed_credit
FROM raw_rows
WHERE NOT is_filtered
GROUP BY ALL
