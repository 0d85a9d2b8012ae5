-- uses: panel_cells
-- Each step carries a series' last three figures and their depths into the next year.
WITH RECURSIVE chain AS (
    SELECT doncode, kpi_code, 2018 AS kpi_year,
           list(number ORDER BY kpi_year) AS figures,
           list(if(number IS NULL, NULL, 0) ORDER BY kpi_year) AS depths
    FROM panel_cells WHERE registered AND kpi_year <= 2018 GROUP BY doncode, kpi_code
    UNION ALL
    SELECT cell.doncode, cell.kpi_code, cell.kpi_year,
           list_append(figures[2:], CASE WHEN reason IS NULL THEN number
                                         WHEN family = 'reach' THEN list_avg(figures)
                                         ELSE coalesce(figures[3], figures[2], figures[1]) END),
           list_append(depths[2:], CASE WHEN number IS NOT NULL THEN 0
                                        WHEN reason IS NULL THEN NULL
                                        WHEN family = 'reach' THEN list_max(depths) + 1
                                        ELSE coalesce(depths[3], depths[2], depths[1]) + 1 END)
    FROM chain JOIN panel_cells cell
      ON cell.doncode = chain.doncode AND cell.kpi_code = chain.kpi_code
     AND cell.kpi_year = chain.kpi_year + 1
)
SELECT doncode, kpi_year, kpi_code, figures[3] AS filled, depths[3] AS depth
FROM chain WHERE kpi_year >= 2019
