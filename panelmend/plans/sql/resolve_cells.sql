-- uses: cells
SELECT doncode, kpi_year, kpi_code, seq AS first_seq, text AS cell_text, number, moment FROM cells
