-- uses: filled_cells, public_figures
SELECT doncode, kpi_year, kpi_code || '_IP' AS kpi_code, value, source, published_value
FROM filled_cells LEFT JOIN public_figures USING (doncode, kpi_year, kpi_code)
WHERE kpi_year = 2022 AND value IS DISTINCT FROM published_value
  AND kpi_code IN (SELECT kpi_code FROM public_figures WHERE kpi_year = 2022)
