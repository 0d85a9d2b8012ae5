-- uses: listed_cells, attempts
SELECT doncode, kpi_year, kpi_code, value, attempt_id
FROM (SELECT * FROM listed_cells UNION ALL BY NAME SELECT * FROM attempts WHERE accepted)
QUALIFY row_number() OVER (PARTITION BY doncode, kpi_year, kpi_code
                           ORDER BY posted_at DESC NULLS LAST, attempt_id DESC) = 1
