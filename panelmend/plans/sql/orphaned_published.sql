-- uses: listed_cells, panel_rows, measures
SELECT doncode, kpi_code, value,
       if(kpi_code IN (SELECT kpi_code || '_IP' FROM measures),
          'not_in_panel', 'no_measure') AS reason
FROM listed_cells
ANTI JOIN (SELECT doncode, kpi_year, kpi_code || '_IP' AS kpi_code FROM panel_rows, measures)
USING (doncode, kpi_year, kpi_code)
WHERE kpi_year = 2023 AND value IS NOT NULL
