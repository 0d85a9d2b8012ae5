-- uses: replies
SELECT reply_id, endpoint, kpi_code, kpi_year,
       (generate_subscripts(elements, 1) - 1)::INT AS position, unnest(elements) AS element
FROM replies WHERE good
