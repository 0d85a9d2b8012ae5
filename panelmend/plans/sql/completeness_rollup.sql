-- uses: panel_cells
SELECT kpi_year, ['zone_family', 'zone', 'family', 'all'][grouping(zone, family) + 1] AS level,
       zone, family, count(*) AS expected_cells, count(number) AS reported_cells,
       count(*) FILTER (WHERE number = 0) AS zero_cells,
       reported_cells / expected_cells AS completeness
FROM panel_cells WHERE registered
GROUP BY kpi_year, CUBE (zone, family)
