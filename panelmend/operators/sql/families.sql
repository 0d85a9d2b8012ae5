-- Every code that has a family.
WITH named (kpi_code, family) AS (
    VALUES ('KPI_TrainFA_Tot', 'reach'), ('KPI_DonBlood_Tot', 'reach'),
           ('KPI_GB_Tot', 'governance'), ('KPI_PeopleVol_Tot', 'governance'),
           ('KPI_PStaff_Tot', 'governance'), ('KPI_noLocalUnits', 'governance'),
           ('KPI_IncomeLC_CHF', 'finance'), ('KPI_expenditureLC_CHF', 'finance')
)
SELECT * FROM named
UNION ALL
SELECT kpi_code, if(kpi_note = 'Metadata', 'status', 'reach')
FROM indicator_catalog ANTI JOIN named USING (kpi_code)
WHERE kpi_note = 'NS Reach - CPD'
   OR kpi_note = 'Metadata' AND kpi_code NOT IN ('KPI_Year', 'DON_Code', 'KPI_Id')
