-- uses: itau, investment_frequency, cycles_six_month, cycles_open_ended
SELECT h AS holder_id,
       (SELECT count(*) FROM investment_frequency f WHERE f.holder_id = h) AS keyword_descriptions,
       (SELECT count(*) FROM cycles_six_month s WHERE s.holder_id = h) AS six_month_cycles,
       count(credit_hash) AS matched_count,
       count(debit_hash) - count(credit_hash) AS unmatched_count,
       unmatched_count > 0.3 * count(debit_hash) AS many_open
FROM (SELECT DISTINCT holder_id AS h FROM itau) LEFT JOIN cycles_open_ended o ON o.holder_id = h
GROUP BY h
