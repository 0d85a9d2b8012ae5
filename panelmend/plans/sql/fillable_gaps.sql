-- uses: filled_cells
SELECT doncode, kpi_code, family, reason, coalesce(len(earlier), 0)::INT AS history_years
FROM filled_cells WHERE kpi_year = 2023 AND reason IS NOT NULL
