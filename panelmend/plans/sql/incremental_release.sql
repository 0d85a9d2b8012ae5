-- uses: apply_overrides, public_figures
SELECT doncode, kpi_year, kpi_code || '_IP' AS kpi_code, value, source, published_value
FROM apply_overrides LEFT JOIN public_figures USING (doncode, kpi_year, kpi_code)
WHERE value IS DISTINCT FROM published_value
