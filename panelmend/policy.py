"""Imputation policy: each indicator's family and the flags that control its imputation."""

from dataclasses import dataclass

REACH = "reach"
GOVERNANCE = "governance"
FINANCE = "finance"
STATUS = "status"

# Default years for job parameters.
FIRST_COLLECTED_YEAR = 2016
FIRST_RELEASED_YEAR = 2019
SETTLED_YEAR = 2022
RELEASE_YEAR = 2023


@dataclass(frozen=True)
class Policy:
    """Indicator code configuration shared by all jobs.

    A code's family comes from the lists below, falling back to its catalog note.
    Reach, governance and finance codes are *measures* and can be imputed; status codes only
    track the progress of an entity's annual submission.
    """

    # Catalog notes that assign a code to a family.
    reach_note: str = "NS Reach - CPD"
    status_note: str = "Metadata"

    # Explicit family assignments, which take precedence over the catalog.
    reach_codes: tuple[str, ...] = ("KPI_TrainFA_Tot", "KPI_DonBlood_Tot")
    governance_codes: tuple[str, ...] = (
        "KPI_GB_Tot",
        "KPI_PeopleVol_Tot",
        "KPI_PStaff_Tot",
        "KPI_noLocalUnits",
    )
    finance_codes: tuple[str, ...] = ("KPI_IncomeLC_CHF", "KPI_expenditureLC_CHF")

    # Codes that have the status note but only duplicate a row's key.
    key_codes: tuple[str, ...] = ("KPI_Year", "DON_Code", "KPI_Id")

    # Status codes that get special handling.
    submitted_flag: str = "KPI_WasSubmitted"
    governance_flag: str = "KPI_NSGS_WasSubmitted"
    validated_flag: str = "validated"
    submission_dates: tuple[str, ...] = ("KPI_FirstSubmitDate", "KPI_NSR_SubmitDate")

    # The measure used as a proxy for entity size.
    size_code: str = "KPI_PeopleVol_Tot"

    # Number of prior years that imputation may use.
    lookback: int = 3

    # Leading columns of wide tables, kept even if their codes are removed from the catalog.
    measure_layout: tuple[str, ...] = ()
    status_layout: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.lookback < 1:
            raise ValueError(f"lookback must be at least 1, not {self.lookback}")

    @property
    def named_families(self) -> dict[str, str]:
        """Mapping from each explicitly listed code to its family."""
        return {
            **dict.fromkeys(self.reach_codes, REACH),
            **dict.fromkeys(self.governance_codes, GOVERNANCE),
            **dict.fromkeys(self.finance_codes, FINANCE),
        }

    def window(self, year: int) -> range:
        """Return ``year`` and the prior years in its lookback window."""
        return span(year - self.lookback, year)

    def long_window(self, year: int) -> range:
        """Return the years loaded for column-wise imputation: ``window`` plus one earlier year."""
        return span(year - self.lookback - 1, year)


def span(first_year: int, last_year: int) -> range:
    """Return the years from ``first_year`` to ``last_year``, inclusive."""
    if first_year > last_year:
        raise ValueError(
            f"the first year {first_year} lies after the last year {last_year}"
        )
    return range(first_year, last_year + 1)


# Policy for the standard questionnaire, with codes listed in wide-table column order.
DEFAULT_POLICY = Policy(
    measure_layout=(
        "KPI_ReachDRER_CPD",
        "KPI_ClimateHeat_CPD",
        "KPI_ReachMeals_CPD",
        "KPI_ReachClinic_CPD",
        "KPI_ReachHousing_CPD",
        "KPI_ReachWells_CPD",
        "KPI_ReachVouchers_CPD",
        "KPI_ReachSchools_CPD",
        "KPI_ReachElders_CPD",
        "KPI_ReachTransit_CPD",
        "KPI_ReachJobs_CPD",
        "KPI_ReachAlerts_CPD",
        "KPI_Reach_IPX_CPD",
        "KPI_ReachOnline_CPD",
        "KPI_ReachPilot_CPD",
        "KPI_TrainFA_Tot",
        "KPI_DonBlood_Tot",
        "KPI_GB_Tot",
        "KPI_PeopleVol_Tot",
        "KPI_PStaff_Tot",
        "KPI_noLocalUnits",
        "KPI_IncomeLC_CHF",
        "KPI_expenditureLC_CHF",
    ),
    status_layout=(
        "KPI_WasSubmitted",
        "KPI_Reach_WasSubmitted",
        "KPI_NSGS_WasSubmitted",
        "KPI_Money_WasSubmitted",
        "validated",
        "KPI_FirstSubmitDate",
        "KPI_NSR_SubmitDate",
        "KPI_ReviewDate",
    ),
)
