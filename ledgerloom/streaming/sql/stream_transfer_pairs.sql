-- uses: transfer_pairs
SELECT * FROM transfer_pairs
