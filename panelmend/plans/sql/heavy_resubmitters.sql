SELECT doncode, kpi_code, count(*) AS saves, (sum(saves) OVER ())::BIGINT AS total_rows
FROM kpi_values WHERE doncode IS NOT NULL
GROUP BY doncode, kpi_code
QUALIFY 1000 * saves >= total_rows
