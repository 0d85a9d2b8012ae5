-- uses: listed_cells, attempts
WITH events AS (
    SELECT doncode, kpi_year, kpi_code, value FROM listed_cells
    UNION ALL BY NAME
    SELECT * FROM attempts WHERE accepted
), openers AS (
    SELECT * FROM events
    WINDOW cell AS (
        PARTITION BY doncode, kpi_year, kpi_code ORDER BY posted_at NULLS FIRST, attempt_id)
    QUALIFY row_number() OVER cell = 1 OR value IS DISTINCT FROM lag(value) OVER cell
)
SELECT doncode, kpi_year, kpi_code, (count(attempt_id) OVER in_turn)::INT AS version, value, run_id,
       posted_at AS valid_from, lead(posted_at) OVER in_turn AS valid_to
FROM openers
WINDOW in_turn AS (
    PARTITION BY doncode, kpi_year, kpi_code ORDER BY posted_at NULLS FIRST, attempt_id)
