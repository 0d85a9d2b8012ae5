-- uses: filled_cells
SELECT doncode, kpi_code, nso_don_name, zone, filled, method
FROM filled_cells
ANTI JOIN (SELECT * FROM cells WHERE kpi_year IN (2021, 2022) AND number IS NOT NULL)
USING (doncode, kpi_code)
WHERE kpi_year = 2023 AND was_filled
