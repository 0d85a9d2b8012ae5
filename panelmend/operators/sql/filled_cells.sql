-- uses: panel_cells
-- Every cell, with each year filled on its own by the standard rule.
WITH looked_back AS (
    SELECT *,
           list(number) FILTER (WHERE number IS NOT NULL) OVER (
               PARTITION BY doncode, kpi_code ORDER BY kpi_year
               RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING) AS earlier
    FROM panel_cells
)
SELECT *,
       list_avg(earlier) AS earlier_mean,
       earlier[-1] AS earlier_latest,
       CASE WHEN reason IS NULL THEN number
            WHEN family = 'reach' THEN earlier_mean
            ELSE earlier_latest END AS filled,
       CASE WHEN number IS NOT NULL THEN 'reported'
            WHEN filled IS NULL THEN 'missing'
            WHEN reason = 'section' THEN 'section_carry_forward'
            WHEN family = 'reach' THEN 'mean'
            ELSE 'carry_forward' END AS method,
       number IS NULL AND filled IS NOT NULL AS was_filled,
       trunc(filled)::BIGINT AS value,
       if(number IS NULL, 'I', 'NSI') AS source
FROM looked_back
