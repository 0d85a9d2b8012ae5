-- uses: replies, families
SELECT kpi_code, kpi_year::INT AS kpi_year, page_id,
       count(reply_id) AS tries, arg_max_null(status, reply_id) AS last_status
FROM families
CROSS JOIN range(2020, 2024) years (kpi_year)
CROSS JOIN (SELECT DISTINCT page_id FROM api_replies WHERE page_id IS NOT NULL) pages
LEFT JOIN (SELECT * FROM replies WHERE endpoint = 'KpiValue') USING (kpi_code, kpi_year, page_id)
GROUP BY ALL
HAVING bool_or(good) IS NOT TRUE
