-- uses: read_run_logs, listed_cells
WITH logged AS (
    SELECT doncode, kpi_year, kpi_code, last(value ORDER BY run_at, path, position) AS logged_value,
           max(run_at) AS logged_at, count(DISTINCT path) AS log_files
    FROM read_run_logs GROUP BY ALL
)
SELECT logged.*, value AS published_value,
       CASE WHEN seq IS NULL THEN 'absent'
            WHEN logged_value IS NOT DISTINCT FROM value THEN 'match'
            ELSE 'differs' END AS outcome
FROM logged LEFT JOIN listed_cells USING (doncode, kpi_year, kpi_code)
