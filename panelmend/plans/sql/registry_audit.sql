-- uses: cells, members
WITH entities AS (
    SELECT doncode, members.doncode IS NOT NULL AS registered,
           (SELECT count(*) FROM cells WHERE cells.doncode = everyone.doncode) AS cells,
           if(nso_don_name IS NULL, 0, count(*) OVER (PARTITION BY nso_don_name) - 1) AS namesakes
    FROM (SELECT doncode FROM members UNION SELECT doncode FROM kpi_values) everyone
    LEFT JOIN members USING (doncode)
    WHERE doncode IS NOT NULL
)
SELECT doncode, 'unregistered' AS issue, cells, namesakes FROM entities WHERE NOT registered
UNION ALL
SELECT doncode, 'silent', cells, namesakes FROM entities WHERE registered AND cells = 0
UNION ALL
SELECT doncode, 'namesake', cells, namesakes FROM entities WHERE namesakes > 0
