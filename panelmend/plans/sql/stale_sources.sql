-- uses: apply_overrides, public_figures
SELECT doncode, kpi_code, value, source, published_source
FROM apply_overrides JOIN public_figures USING (doncode, kpi_year, kpi_code)
WHERE value = published_value AND source IS DISTINCT FROM published_source
