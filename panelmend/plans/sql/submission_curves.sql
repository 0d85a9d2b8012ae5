-- uses: cells
SELECT kpi_code, kpi_year, month(moment)::INT AS month, count(*) AS submissions,
       (sum(submissions) OVER (
           PARTITION BY kpi_code, kpi_year ORDER BY month))::BIGINT AS cumulative
FROM cells
WHERE kpi_code IN ('KPI_FirstSubmitDate', 'KPI_NSR_SubmitDate')
  AND kpi_year BETWEEN 2020 AND 2023 AND moment IS NOT NULL
GROUP BY kpi_code, kpi_year, month
