-- uses: status_counts
SELECT kpi_code, (row_number() OVER (ORDER BY priority NULLS LAST, kpi_code))::INT AS position,
       max(yes) FILTER (WHERE kpi_year = 2020) AS yes_2020,
       max(yes) FILTER (WHERE kpi_year = 2021) AS yes_2021,
       max(yes) FILTER (WHERE kpi_year = 2022) AS yes_2022,
       max(yes) FILTER (WHERE kpi_year = 2023) AS yes_2023,
       max(no) FILTER (WHERE kpi_year = 2020) AS no_2020,
       max(no) FILTER (WHERE kpi_year = 2021) AS no_2021,
       max(no) FILTER (WHERE kpi_year = 2022) AS no_2022,
       max(no) FILTER (WHERE kpi_year = 2023) AS no_2023,
       max(missing) FILTER (WHERE kpi_year = 2020) AS missing_2020,
       max(missing) FILTER (WHERE kpi_year = 2021) AS missing_2021,
       max(missing) FILTER (WHERE kpi_year = 2022) AS missing_2022,
       max(missing) FILTER (WHERE kpi_year = 2023) AS missing_2023
FROM status_counts
FULL JOIN (VALUES ('KPI_WasSubmitted', 1), ('validated', 2)) main (kpi_code, priority)
USING (kpi_code)
GROUP BY kpi_code, priority
