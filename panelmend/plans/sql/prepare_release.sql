-- uses: filled_cells
SELECT doncode, kpi_year, kpi_code, family, value, source, method
FROM filled_cells WHERE kpi_year = 2023
