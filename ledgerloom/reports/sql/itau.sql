-- uses: movements
SELECT * FROM movements WHERE bank_code = 'itau'
