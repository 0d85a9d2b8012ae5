-- uses: cells, public_figures
WITH compared AS (
    SELECT kpi_year, kpi_code, published_value AS estimate, trunc(number)::BIGINT AS reported
    FROM cells JOIN public_figures USING (doncode, kpi_year, kpi_code)
    WHERE number IS NOT NULL AND published_source = 'I'
)
SELECT kpi_year, kpi_code, count(*) AS cells, sum(estimate)::BIGINT AS estimated_total,
       sum(reported)::BIGINT AS reported_total, sum(abs(estimate - reported))::BIGINT AS abs_error,
       count(*) FILTER (WHERE estimate > reported) AS too_high,
       count(*) FILTER (WHERE estimate < reported) AS too_low
FROM compared GROUP BY ALL
