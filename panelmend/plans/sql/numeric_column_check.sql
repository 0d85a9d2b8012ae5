-- uses: cells, families
WITH loaded AS (
    SELECT *, count(*) OVER (PARTITION BY kpi_code, text) AS frequency
    FROM cells WHERE kpi_year BETWEEN 2020 AND 2023
)
SELECT kpi_code, family, count(text) AS cells, count(text) - count(number) AS unreadable,
       unreadable = 0 AS converts,
       first(text ORDER BY frequency DESC, text) FILTER (WHERE number IS NULL) AS commonest_bad
FROM families LEFT JOIN loaded USING (kpi_code)
GROUP BY kpi_code, family
