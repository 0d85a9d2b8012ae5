-- uses: panel_rows
SELECT doncode, kpi_year, doncode || kpi_year || '.0' AS row_key, registered,
       nso_don_name, zone AS nso_zon_name, iso_3,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachDRER_CPD') AS kpi_reachdrer_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ClimateHeat_CPD') AS kpi_climateheat_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachMeals_CPD') AS kpi_reachmeals_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachClinic_CPD') AS kpi_reachclinic_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachHousing_CPD') AS kpi_reachhousing_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachWells_CPD') AS kpi_reachwells_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachVouchers_CPD') AS kpi_reachvouchers_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachSchools_CPD') AS kpi_reachschools_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachElders_CPD') AS kpi_reachelders_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachTransit_CPD') AS kpi_reachtransit_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachJobs_CPD') AS kpi_reachjobs_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachAlerts_CPD') AS kpi_reachalerts_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_Reach_IPX_CPD') AS kpi_reach_ipx_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachOnline_CPD') AS kpi_reachonline_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_ReachPilot_CPD') AS kpi_reachpilot_cpd,
       max(number) FILTER (WHERE kpi_code = 'KPI_TrainFA_Tot') AS kpi_trainfa_tot,
       max(number) FILTER (WHERE kpi_code = 'KPI_DonBlood_Tot') AS kpi_donblood_tot,
       max(number) FILTER (WHERE kpi_code = 'KPI_GB_Tot') AS kpi_gb_tot,
       max(number) FILTER (WHERE kpi_code = 'KPI_PeopleVol_Tot') AS kpi_peoplevol_tot,
       max(number) FILTER (WHERE kpi_code = 'KPI_PStaff_Tot') AS kpi_pstaff_tot,
       max(number) FILTER (WHERE kpi_code = 'KPI_noLocalUnits') AS kpi_nolocalunits,
       max(number) FILTER (WHERE kpi_code = 'KPI_IncomeLC_CHF') AS kpi_incomelc_chf,
       max(number) FILTER (WHERE kpi_code = 'KPI_expenditureLC_CHF') AS kpi_expenditurelc_chf,
       max(number) FILTER (WHERE kpi_code = 'KPI_WasSubmitted') AS kpi_wassubmitted,
       max(number) FILTER (WHERE kpi_code = 'KPI_Reach_WasSubmitted') AS kpi_reach_wassubmitted,
       max(number) FILTER (WHERE kpi_code = 'KPI_NSGS_WasSubmitted') AS kpi_nsgs_wassubmitted,
       max(number) FILTER (WHERE kpi_code = 'KPI_Money_WasSubmitted') AS kpi_money_wassubmitted,
       max(number) FILTER (WHERE kpi_code = 'validated') AS validated,
       max(moment) FILTER (WHERE kpi_code = 'KPI_FirstSubmitDate') AS kpi_firstsubmitdate,
       max(moment) FILTER (WHERE kpi_code = 'KPI_NSR_SubmitDate') AS kpi_nsr_submitdate,
       max(moment) FILTER (WHERE kpi_code = 'KPI_ReviewDate') AS kpi_reviewdate
FROM panel_rows
LEFT JOIN (SELECT * FROM cells SEMI JOIN families USING (kpi_code)) USING (doncode, kpi_year)
WHERE kpi_year >= 2020
GROUP BY ALL
