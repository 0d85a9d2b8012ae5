-- uses: backfill_releases
WITH bases (basis) AS (
    VALUES ('reported'), ('imputed')
), counted AS (
    SELECT basis, doncode, kpi_year, kpi_code, value FROM backfill_releases CROSS JOIN bases
    WHERE value IS NOT NULL AND (basis = 'imputed' OR source = 'NSI')
), pairs AS (
    SELECT basis, kpi_year, kpi_code, this_year.value AS now, last_year.value AS before
    FROM counted this_year
    FULL JOIN (SELECT * REPLACE (kpi_year + 1 AS kpi_year) FROM counted) last_year
    USING (basis, doncode, kpi_year, kpi_code)
)
SELECT basis, kpi_year::INT AS kpi_year, kpi_code,
       coalesce(sum(now - before), 0)::BIGINT AS continuing,
       coalesce(sum(now) FILTER (WHERE before IS NULL), 0)::BIGINT AS entered,
       coalesce(sum(before) FILTER (WHERE now IS NULL), 0)::BIGINT AS dropped,
       continuing + entered - dropped AS change,
       count(before) FILTER (WHERE now IS NULL) AS dropouts
FROM bases CROSS JOIN range(2020, 2024) years (kpi_year) CROSS JOIN measures
LEFT JOIN pairs USING (basis, kpi_year, kpi_code)
GROUP BY basis, kpi_year, kpi_code
