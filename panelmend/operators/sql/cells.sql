-- uses: saves
-- The save that gives each cell its text.
SELECT * FROM saves
WHERE doncode IS NOT NULL AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doncode, kpi_year, kpi_code ORDER BY seq) = 1
