-- uses: conformed
SELECT * FROM conformed
