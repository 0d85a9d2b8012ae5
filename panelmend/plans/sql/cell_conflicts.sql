-- uses: saves, measures
SELECT doncode, kpi_year, kpi_code, count(*) AS saves, count(DISTINCT number) AS distinct_numbers,
       arg_min(number, seq) AS first_number, arg_max(number, seq) AS last_number,
       min(number) AS min_number, max(number) AS max_number
FROM saves SEMI JOIN measures USING (kpi_code)
WHERE doncode IS NOT NULL AND number IS NOT NULL
GROUP BY ALL
HAVING distinct_numbers > 1
