-- uses: filled_cells
SELECT doncode, kpi_year, kpi_code, family, number AS original,
       if(kpi_year = 2023, filled, number) AS filled,
       if(kpi_year < 2023 AND number IS NULL, 'missing', method) AS method
FROM filled_cells WHERE kpi_year >= 2020
