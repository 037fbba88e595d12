-- uses: canonical
SELECT * REPLACE (debit_amount::DOUBLE AS debit_amount, credit_amount::DOUBLE AS credit_amount,
                  balance_amount::DOUBLE AS balance_amount)
FROM canonical
