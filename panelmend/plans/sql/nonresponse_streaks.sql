-- uses: cells, members
WITH missed AS (
    SELECT doncode, kpi_year, count(text) > 0 AS drafted,
           kpi_year - row_number() OVER (PARTITION BY doncode ORDER BY kpi_year) AS spell
    FROM members CROSS JOIN range(2016, 2024) years (kpi_year)
    LEFT JOIN cells USING (doncode, kpi_year)
    GROUP BY doncode, kpi_year
    HAVING bool_or(kpi_code = 'KPI_WasSubmitted' AND number = 1) IS NOT TRUE
)
SELECT doncode, min(kpi_year)::INT AS first_year, max(kpi_year)::INT AS last_year,
       count(*)::INT AS years, last_year = 2023 AS ongoing, count(*) > 3 AS beyond_lookback,
       count_if(drafted)::INT AS draft_years
FROM missed GROUP BY doncode, spell
