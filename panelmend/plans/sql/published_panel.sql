-- uses: public_figures, members
SELECT doncode, kpi_year, grid.doncode IS NOT NULL AS registered,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachDRER_CPD') AS kpi_reachdrer_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ClimateHeat_CPD') AS kpi_climateheat_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachMeals_CPD') AS kpi_reachmeals_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachClinic_CPD') AS kpi_reachclinic_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachHousing_CPD') AS kpi_reachhousing_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachWells_CPD') AS kpi_reachwells_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachVouchers_CPD') AS kpi_reachvouchers_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachSchools_CPD') AS kpi_reachschools_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachElders_CPD') AS kpi_reachelders_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachTransit_CPD') AS kpi_reachtransit_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachJobs_CPD') AS kpi_reachjobs_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachAlerts_CPD') AS kpi_reachalerts_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_Reach_IPX_CPD') AS kpi_reach_ipx_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachOnline_CPD') AS kpi_reachonline_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_ReachPilot_CPD') AS kpi_reachpilot_cpd,
       max(figure) FILTER (WHERE kpi_code = 'KPI_TrainFA_Tot') AS kpi_trainfa_tot,
       max(figure) FILTER (WHERE kpi_code = 'KPI_DonBlood_Tot') AS kpi_donblood_tot,
       max(figure) FILTER (WHERE kpi_code = 'KPI_GB_Tot') AS kpi_gb_tot,
       max(figure) FILTER (WHERE kpi_code = 'KPI_PeopleVol_Tot') AS kpi_peoplevol_tot,
       max(figure) FILTER (WHERE kpi_code = 'KPI_PStaff_Tot') AS kpi_pstaff_tot,
       max(figure) FILTER (WHERE kpi_code = 'KPI_noLocalUnits') AS kpi_nolocalunits,
       max(figure) FILTER (WHERE kpi_code = 'KPI_IncomeLC_CHF') AS kpi_incomelc_chf,
       max(figure) FILTER (WHERE kpi_code = 'KPI_expenditureLC_CHF') AS kpi_expenditurelc_chf
FROM (SELECT * FROM members, (VALUES (2022), (2023)) years (kpi_year)) grid
FULL JOIN (SELECT *, published_value AS figure FROM public_figures) USING (doncode, kpi_year)
WHERE kpi_year IN (2022, 2023)
GROUP BY ALL
