-- uses: impute_column_gated
WITH gaps AS (
    SELECT * FROM panel_cells JOIN impute_column_gated USING (doncode, kpi_year, kpi_code)
    WHERE kpi_year = 2022 AND registered AND number IS NULL
)
SELECT kpi_code, family, count(*) FILTER (WHERE NOT submitted) AS trigger_gaps,
       trigger_gaps > 0 AS gate_open, count(filled) AS gated_fills,
       count(filled) FILTER (
           WHERE submitted AND (family <> 'governance' OR submitted_governance)) AS extra_fills
FROM measures LEFT JOIN gaps USING (kpi_code, family)
GROUP BY kpi_code, family
