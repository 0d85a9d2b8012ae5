-- uses: panel_rows, measures
-- Every panel row and measure, with its number and the reason why a gap may be filled.
SELECT panel_rows.*, measures.*, number,
       CASE WHEN number IS NOT NULL OR NOT registered THEN NULL
            WHEN NOT submitted THEN 'unsubmitted'
            WHEN family = 'governance' AND NOT submitted_governance THEN 'section'
       END AS reason
FROM panel_rows CROSS JOIN measures LEFT JOIN cells USING (doncode, kpi_year, kpi_code)
