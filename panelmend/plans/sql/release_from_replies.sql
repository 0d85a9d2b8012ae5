-- uses: indicator_catalog=read_catalog, entity_registry=read_entities
-- uses: kpi_values=pulled_saves, published_values=pulled_figures
-- uses: prepare_release, public_figures
SELECT doncode, kpi_year, kpi_code || '_IP' AS kpi_code, value, source, published_value
FROM prepare_release LEFT JOIN public_figures USING (doncode, kpi_year, kpi_code)
WHERE value IS DISTINCT FROM published_value
