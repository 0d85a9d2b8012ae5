-- uses: cells, measures
WITH baselines AS (
    SELECT doncode, kpi_code, median(number) AS baseline
    FROM cells SEMI JOIN measures USING (kpi_code)
    WHERE kpi_year BETWEEN 2020 AND 2022 AND number > 0 GROUP BY ALL
)
SELECT doncode, kpi_year, kpi_code, number, baseline, number / baseline AS ratio,
       if(number > baseline, 'high', 'low') AS direction,
       (doncode, kpi_year, kpi_code) IN (
           SELECT (doncode, kpi_year, kpi_code) FROM manual_overrides) AS overridden
FROM cells JOIN baselines USING (doncode, kpi_code)
WHERE kpi_year = 2023 AND number > 0 AND (number > 10 * baseline OR baseline > 10 * number)
