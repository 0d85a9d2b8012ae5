-- The row that decides each cell of the published table.
SELECT * FROM published_values
WHERE doncode IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY doncode, kpi_year, kpi_code ORDER BY value IS NULL, seq) = 1
