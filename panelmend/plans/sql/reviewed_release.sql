-- uses: indicator_catalog=read_catalog, entity_registry=read_entities
-- uses: kpi_values=pulled_saves, published_values=pulled_figures
-- uses: apply_overrides, public_figures
WITH forced AS (
    SELECT doncode, kpi_year, kpi_code,
           trunc(if(family = 'reach', earlier_mean, earlier_latest))::BIGINT AS estimate
    FROM filled_cells SEMI JOIN forced_entities USING (doncode)
    WHERE registered
), released AS (
    SELECT doncode, kpi_year, kpi_code, if(method = 'missing', estimate, value) AS value, source,
           if(method = 'missing' AND estimate IS NOT NULL, 'forced', method) AS method
    FROM apply_overrides LEFT JOIN forced USING (doncode, kpi_year, kpi_code)
), year_before AS (
    SELECT doncode, kpi_code, published_value AS previous_value
    FROM public_figures WHERE kpi_year = 2022
)
SELECT doncode, kpi_year, kpi_code || '_IP' AS kpi_code, value, source, method, published_value,
       coalesce(value, 0) - coalesce(published_value, 0) AS delta, previous_value
FROM released
LEFT JOIN public_figures USING (doncode, kpi_year, kpi_code)
LEFT JOIN year_before USING (doncode, kpi_code)
WHERE value IS DISTINCT FROM published_value
