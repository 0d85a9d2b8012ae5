-- uses: cells
WITH breakdowns AS (
    SELECT kpi_code, details.parent_code AS parent, count(*) OVER (PARTITION BY parent) AS listed
    FROM indicator_catalog WHERE parent IS NOT NULL
), sums AS (
    SELECT doncode, kpi_year, parent AS kpi_code, sum(number) AS breakdown_sum,
           count(number) AS reported_breakdowns, listed AS listed_breakdowns
    FROM cells JOIN breakdowns USING (kpi_code) GROUP BY doncode, kpi_year, parent, listed
)
SELECT doncode, kpi_year, kpi_code, number AS total,
       breakdown_sum, reported_breakdowns, listed_breakdowns,
       CASE WHEN breakdown_sum - total > 1 THEN 'over'
            WHEN total - breakdown_sum > 1 AND reported_breakdowns = listed_breakdowns THEN 'under'
       END AS issue
FROM cells JOIN sums USING (doncode, kpi_year, kpi_code)
WHERE issue IS NOT NULL
