-- uses: panel_rows
WITH answers AS (
    SELECT kpi_year::INT AS kpi_year, kpi_code,
           CASE WHEN doncode IS NULL THEN NULL
                WHEN text IS NULL THEN 'missing'
                WHEN contains(kpi_code, 'Date') OR number = 1 THEN 'yes'
                WHEN number = 0 THEN 'no' END AS answer
    FROM families CROSS JOIN range(2016, 2024) years (kpi_year)
    LEFT JOIN panel_rows USING (kpi_year)
    LEFT JOIN cells USING (doncode, kpi_year, kpi_code)
    WHERE family = 'status'
)
SELECT kpi_year, kpi_code,
       count(*) FILTER (WHERE answer = 'yes') AS yes,
       count(*) FILTER (WHERE answer = 'no') AS no,
       count(*) FILTER (WHERE answer = 'missing') AS missing
FROM answers GROUP BY ALL
