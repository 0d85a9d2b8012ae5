-- uses: listed_cells, attempts
WITH withdrawn AS (
    SELECT run_id FROM attempts GROUP BY run_id
    HAVING min(posted_at) >= '2024-08-01' AND min(posted_at) < '2024-10-01'
), latest AS (
    SELECT * FROM attempts WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY doncode, kpi_year, kpi_code ORDER BY posted_at DESC, attempt_id DESC) = 1
), standing AS (
    SELECT * FROM attempts ANTI JOIN withdrawn USING (run_id) WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY doncode, kpi_year, kpi_code ORDER BY posted_at DESC, attempt_id DESC) = 1
), restored AS (
    SELECT doncode, kpi_year, kpi_code,
           if(standing.accepted, standing.value, listed.value) AS value,
           CASE WHEN standing.accepted THEN standing.source
                WHEN seq IS NOT NULL THEN listed.source
                ELSE 'I' END AS source,
           latest.value AS published_value, latest.run_id
    FROM latest
    LEFT JOIN standing USING (doncode, kpi_year, kpi_code)
    LEFT JOIN listed_cells listed USING (doncode, kpi_year, kpi_code)
)
SELECT * FROM restored WHERE value IS DISTINCT FROM published_value
