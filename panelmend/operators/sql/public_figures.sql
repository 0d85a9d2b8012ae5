-- uses: listed_cells, measures
-- The public figures of measures, under their plain codes.
SELECT doncode, kpi_year, measures.kpi_code, value AS published_value, source AS published_source
FROM listed_cells JOIN measures ON listed_cells.kpi_code = measures.kpi_code || '_IP'
WHERE value IS NOT NULL
