-- uses: families
SELECT * FROM families WHERE family <> 'status'
