-- uses: backtest_cases
SELECT kpi_year, kpi_code, method, count(*) AS cases, avg(abs_error) AS mean_abs_error,
       avg(rel_error) AS mean_rel_error, median(rel_error) AS median_rel_error
FROM backtest_cases GROUP BY ALL
