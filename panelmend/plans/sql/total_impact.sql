-- uses: apply_overrides, public_figures
WITH totals AS (
    SELECT kpi_code,
           (SELECT coalesce(sum(published_value), 0)::BIGINT FROM public_figures
            WHERE kpi_code = measures.kpi_code AND kpi_year = 2023) AS published_total,
           (SELECT coalesce(sum(value), 0)::BIGINT FROM apply_overrides
            WHERE kpi_code = measures.kpi_code) AS new_total
    FROM measures
)
SELECT *, new_total - published_total AS change,
       change / nullif(published_total, 0) * 100 AS percent_change
FROM totals
