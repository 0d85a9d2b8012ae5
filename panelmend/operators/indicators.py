"""Classify the indicator catalog into families."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    try_element_at,
    when,
)

from panelmend.functions.codes import published_code
from panelmend.functions.frames import typed_literal, single_row_df
from panelmend.policy import DEFAULT_POLICY, REACH, STATUS, Policy

# Classified codes come from a single questionnaire, so their number does not grow with the data.
# They are inlined as literals in query plans; exceeding this limit is treated as invalid input.
MAX_INDICATORS = 10_000


@dataclass(frozen=True)
class Indicators:
    """Mapping from each classified indicator code to its family."""

    families: Mapping[str, str]

    @classmethod
    def load(cls, catalog: DataFrame, policy: Policy = DEFAULT_POLICY) -> "Indicators":
        """Load the classified codes from ``catalog`` and add those defined in the policy."""
        rows = (
            catalog.select("kpi_code", _derive_family(policy))
            .dropna()
            .take(MAX_INDICATORS + 1)
        )
        if len(rows) > MAX_INDICATORS:
            raise ValueError(f"more than {MAX_INDICATORS} indicators have a family")
        return cls(dict(sorted((policy.named_families | dict(rows)).items())))

    @property
    def classified(self) -> list[str]:
        """The codes that have a family."""
        return list(self.families)

    @property
    def measures(self) -> list[str]:
        """The codes that can be imputed and are published."""
        return [code for code in self.classified if self.families[code] != STATUS]

    def of_family(self, family: str) -> list[str]:
        """Return the codes in ``family``."""
        return [code for code in self.families if self.families[code] == family]

    def family_map(self, codes: list[str]) -> Column:
        """Return a map literal from code to family, preserving the order of ``codes``."""
        return typed_literal(
            {code: self.families.get(code) for code in codes}, "map<string, string>"
        )

    def group(
        self,
        rows: DataFrame,
        codes: list[str] | None = None,
        *,
        with_family: bool = False,
        **dimensions: Iterable,
    ) -> GroupedData:
        """Group ``rows`` by ``dimensions`` and code, including groups that have no data.

        Each measure, or each of ``codes``, is padded with a null row for every combination of
        dimension values. Aggregates must therefore count a column's non-null values, not rows.
        """
        families = self.family_map(self.measures if codes is None else codes)
        groups = single_row_df(rows.sparkSession).select(
            explode(families).alias("kpi_code", "family")
        )
        for name, values in dimensions.items():
            groups = groups.withColumn(name, explode(lit(list(values))))
        keys = (
            [*dimensions, "kpi_code", "family"]
            if with_family
            else [*dimensions, "kpi_code"]
        )
        return rows.unionByName(groups, allowMissingColumns=True).groupBy(*keys)


def classify_catalog(catalog: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per classified code, with its family, published code and family size."""
    policy_codes = single_row_df(catalog.sparkSession).select(
        explode(typed_literal(list(policy.named_families), "array<string>")).alias(
            "kpi_code"
        )
    )
    return (
        catalog.unionByName(policy_codes, allowMissingColumns=True)
        .select("kpi_code", _derive_family(policy))
        .dropna()
        .distinct()
        .withColumn("published_code", when(col("family") != STATUS, published_code()))
        .withColumn("family_size", count("*").over(Window.partitionBy("family")))
    )


def _derive_family(policy: Policy) -> Column:
    code, note = col("kpi_code"), col("kpi_note")
    by_code = try_element_at(
        typed_literal(policy.named_families, "map<string, string>"), code
    )
    is_status = (note == policy.status_note) & ~code.isin(*policy.key_codes)
    by_note = when(note == policy.reach_note, REACH).when(is_status, STATUS)
    return coalesce(by_code, by_note).alias("family")
