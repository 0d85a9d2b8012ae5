-- uses: filled_cells
SELECT doncode, kpi_year, kpi_code,
       registered AND listed.doncode IS NOT NULL AS forced,
       number AS original,
       CASE WHEN number IS NOT NULL THEN number
            WHEN NOT forced THEN if(kpi_year = 2023, filled, NULL)
            WHEN family = 'reach' THEN avg(number) OVER (PARTITION BY doncode, kpi_code)
            ELSE last_value(number IGNORE NULLS) OVER (
                PARTITION BY doncode, kpi_code ORDER BY kpi_year)
       END AS filled
FROM filled_cells LEFT JOIN (SELECT DISTINCT doncode FROM forced_entities) listed USING (doncode)
WHERE kpi_year >= 2020
