-- uses: saves, families, members
SELECT seq, doncode, kpi_year, kpi_code, value,
       CASE WHEN doncode IS NULL THEN 'no_entity'
            WHEN members.doncode IS NULL THEN 'unregistered'
            WHEN family IS NULL AND indicator_catalog.kpi_code IS NULL THEN 'unknown_code'
            WHEN family IS NULL OR text IS NULL THEN NULL
            WHEN family <> 'status' THEN if(number IS NULL, 'bad_number', NULL)
            WHEN contains(kpi_code, 'Date') THEN if(moment IS NULL, 'bad_date', NULL)
            WHEN number IS NULL OR number NOT IN (0, 1) THEN 'bad_flag'
       END AS reason
FROM saves
LEFT JOIN members USING (doncode)
LEFT JOIN families USING (kpi_code)
LEFT JOIN indicator_catalog USING (kpi_code)
WHERE reason IS NOT NULL
