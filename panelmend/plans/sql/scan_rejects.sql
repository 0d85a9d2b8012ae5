-- uses: replies
SELECT reply_id, endpoint, kpi_code, kpi_year, page_id, status,
       CASE WHEN status IS NULL THEN 'no_reply'
            WHEN status <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS reason,
       bool_or(good) OVER (
           PARTITION BY endpoint, kpi_code, kpi_year, page_id ORDER BY reply_id DESC) AS recovered
FROM replies
QUALIFY NOT good
