-- uses: panel_cells
SELECT doncode, kpi_year, kpi_code, number AS original,
       if(number IS NULL,
          count_if(number IS NULL) OVER (PARTITION BY doncode, kpi_code ORDER BY kpi_year),
          NULL)::INT AS gap_rank,
       if(gap_rank <= 3,
          list_avg(list(number ORDER BY kpi_year) OVER (PARTITION BY doncode, kpi_code)),
          number) AS filled
FROM panel_cells
WHERE registered AND family = 'reach' AND kpi_year BETWEEN 2018 AND 2022
