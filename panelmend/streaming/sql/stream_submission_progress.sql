-- uses: cells, members
WITH activity AS (
    SELECT kpi_year, zone, doncode, saved_at,
           if(seq IN (SELECT seq FROM cells WHERE number = 1), kpi_code, NULL) AS set_flag
    FROM kpi_values JOIN members USING (doncode)
)
SELECT kpi_year, zone, count(DISTINCT doncode) AS started,
       count(DISTINCT doncode) FILTER (WHERE set_flag = 'KPI_WasSubmitted') AS submitted,
       count(DISTINCT doncode) FILTER (WHERE set_flag = 'validated') AS validated,
       make_timestamp(epoch_us(max(saved_at))) AS last_saved_at
FROM activity GROUP BY ALL
