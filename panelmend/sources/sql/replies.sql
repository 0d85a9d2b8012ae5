-- Every reply once, with its elements if it is good.
WITH opened AS (
    SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM api_replies
)
SELECT * EXCLUDE (document),
       CASE WHEN json_type(document) = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]') END AS elements,
       elements IS NOT NULL AS good
FROM opened
