-- uses: panel_cells
WITH series AS (
    SELECT doncode, kpi_code,
           string_agg(if(number IS NULL, '0', '1'), '' ORDER BY kpi_year) AS pattern,
           arg_max(submitted, kpi_year) AS submitted
    FROM panel_cells WHERE registered AND kpi_year >= 2020 GROUP BY ALL
)
SELECT kpi_code, pattern, count(*) AS entities,
       count(*) FILTER (WHERE NOT submitted) AS unsubmitted,
       count(*) / (SELECT count(*) FROM members) AS share
FROM series GROUP BY kpi_code, pattern
