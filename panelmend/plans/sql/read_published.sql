-- uses: listed_cells, measures
WITH requested AS (
    SELECT requested_year, requested_year NOT IN (
               SELECT kpi_year FROM published_values
               WHERE kpi_code IN (SELECT kpi_code || '_IP' FROM measures)) AS fallback
    FROM (VALUES (2023), (2024)) years (requested_year)
)
SELECT requested_year, doncode, kpi_year, measures.kpi_code, value, fallback
FROM requested
JOIN listed_cells ON kpi_year = if(fallback, 2022, requested_year)
JOIN measures ON listed_cells.kpi_code = measures.kpi_code || '_IP'
