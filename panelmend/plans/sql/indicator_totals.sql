-- uses: filled_cells
SELECT kpi_code, family, count(method) AS cells,
       count(number) AS reported_cells,
       count(*) FILTER (WHERE was_filled) AS filled_cells,
       count(*) FILTER (WHERE method = 'missing') AS missing_cells,
       count(*) FILTER (WHERE method = 'section_carry_forward') AS section_cells,
       coalesce(sum(value), 0)::BIGINT AS total,
       coalesce(sum(value) FILTER (WHERE was_filled), 0)::BIGINT AS imputed_total
FROM measures LEFT JOIN (SELECT * FROM filled_cells WHERE kpi_year = 2023) USING (kpi_code, family)
GROUP BY ALL
