-- uses: families
SELECT kpi_code, family, if(family = 'status', NULL, kpi_code || '_IP') AS published_code,
       count(*) OVER (PARTITION BY family) AS family_size
FROM families
