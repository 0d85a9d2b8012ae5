-- uses: panel_cells
WITH loaded AS (
    SELECT kpi_year, kpi_code, number,
           CASE WHEN reason IS NULL THEN NULL
                WHEN family = 'reach' THEN avg(number) OVER (PARTITION BY doncode, kpi_code)
                ELSE last_value(number IGNORE NULLS) OVER (
                    PARTITION BY doncode, kpi_code ORDER BY kpi_year)
           END AS fill
    FROM panel_cells WHERE kpi_year >= 2020
)
SELECT kpi_year, kpi_code, coalesce(sum(number), 0) AS total_before,
       total_before + coalesce(sum(fill), 0) AS total_after, count(fill) AS filled_cells
FROM measures CROSS JOIN (VALUES (2022), (2023)) years (kpi_year)
LEFT JOIN loaded USING (kpi_year, kpi_code)
GROUP BY kpi_year, kpi_code
