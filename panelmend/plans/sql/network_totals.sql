-- uses: filled_cells
SELECT kpi_year, kpi_code,
       CASE grouping(zone, iso_3) WHEN 0 THEN 'country' WHEN 1 THEN 'zone' ELSE 'all' END AS level,
       zone, iso_3, count(value) AS entities, coalesce(sum(value), 0)::BIGINT AS total,
       coalesce(sum(value) FILTER (WHERE source = 'I'), 0)::BIGINT AS imputed_total,
       imputed_total / nullif(total, 0) AS imputed_share
FROM filled_cells WHERE registered AND kpi_year >= 2019
GROUP BY kpi_year, kpi_code, ROLLUP (zone, iso_3)
