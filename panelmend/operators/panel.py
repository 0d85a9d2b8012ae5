"""Convert sparse saves into the dense panel used for imputation and reporting.

Only sparse data is shuffled. Saves are reduced to one row per entity and code, aggregated into one
record per entity, and only then exploded across years and codes. A record holds at most one entry
per catalog code, regardless of how many saves the entity has made.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    exists,
    explode,
    expr,
    inline,
    map_entries,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    when,
)

from panelmend.functions.codes import SERIES_KEY
from panelmend.functions.frames import typed_literal
from panelmend.functions.series import lag_number
from panelmend.operators.cells import (
    resolve_cells_as_of,
    resolve_series,
    resolve_series_as_of,
)
from panelmend.operators.indicators import Indicators
from panelmend.policy import DEFAULT_POLICY, Policy, span


def normalize_registry(registry: DataFrame) -> DataFrame:
    """Rename the registry columns to match the other tables and reports."""
    return registry.selectExpr(
        "kpi_don_code AS doncode",
        "true AS registered",
        "nso_don_name",
        "nso_zon_name AS zone",
        "iso_3",
    )


def build_entity_year_grid(registry: DataFrame, years: Iterable[int]) -> DataFrame:
    """Return one row per registered entity and year, whether or not the entity reported."""
    return normalize_registry(registry).withColumn(
        "kpi_year", explode(typed_literal(list(years), "array<int>"))
    )


@dataclass(frozen=True)
class Panel:
    """Saved values together with the registry, indicators and policy used to interpret them.

    A year's *panel rows* are all registered entities, plus any other entity with a non-blank
    value for a classified code in that year.
    """

    values: DataFrame
    registry: DataFrame
    indicators: Indicators
    policy: Policy = DEFAULT_POLICY
    registered_only: bool = False
    carried: tuple[DataFrame, ...] = ()

    @classmethod
    def of(
        cls,
        values: DataFrame,
        registry: DataFrame,
        catalog: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ) -> "Panel":
        """Create a panel for the indicators in ``catalog``."""
        return cls(values, registry, Indicators.load(catalog, policy), policy)

    def registered(self) -> "Panel":
        """Return a copy of this panel restricted to registered entities."""
        return replace(self, registered_only=True)

    def carrying(self, table: DataFrame) -> "Panel":
        """Return a copy of this panel whose cells include the non-key columns of ``table``.

        ``table`` must have at most one row per entity and code. The result matches a left join,
        but the rows are packed into the entity records to avoid shuffling or sorting dense cells.
        """
        return replace(self, carried=(*self.carried, table))

    def cells(
        self,
        years: Sequence[int],
        loaded_years: range | None = None,
        codes: list[str] | None = None,
    ) -> DataFrame:
        """Return every cell of ``years``, including gaps, by applying ``spread`` to ``rows``."""
        return spread(self.rows(years, loaded_years, codes))

    def rows(
        self,
        years: Sequence[int],
        loaded_years: range | None = None,
        codes: list[str] | None = None,
    ) -> DataFrame:
        """Return the panel rows for ``years``.

        Each row has the registry columns, ``registered``, ``submitted``, ``submitted_governance``
        and ``entries``: the entity's series over ``loaded_years`` for each of ``codes`` (default:
        all measures), in order. By default, ``loaded_years`` includes the policy's lookback window.
        """
        loaded_years = loaded_years or span(
            min(years) - self.policy.lookback, max(years)
        )
        codes = self.indicators.measures if codes is None else codes
        series = resolve_series(self._saves_to_load(codes, years), None, loaded_years)
        slots = [{"kpi_year": year, "slot": loaded_years.index(year)} for year in years]
        return self._rows(
            series,
            codes,
            typed_literal(slots, "array<struct<kpi_year: int, slot: int>>"),
        )

    def rows_as_of(self, year: int, cutoffs: Sequence[date]) -> DataFrame:
        """Return the panel rows for ``year`` as of 00:00 UTC on each ``cutoff`` date."""
        loaded_years = self.policy.window(year)
        codes = self.indicators.measures
        flags = [self.policy.submitted_flag, self.policy.governance_flag]
        all_codes = sorted({*self.indicators.classified, *flags})
        # Only measures are imputed from earlier years; flags are needed only for the target year.
        is_needed = col("kpi_code").isin(codes) | (col("kpi_year") == year)
        saves = self._saves_to_load(codes, [year]).where(is_needed)
        slots = [
            {"cutoff": cutoff.isoformat(), "slot": block * len(loaded_years) - 1}
            for block, cutoff in enumerate(cutoffs, start=1)
        ]
        return self._rows(
            resolve_cells_as_of(saves, all_codes, loaded_years, cutoffs),
            codes,
            typed_literal(slots, "array<struct<cutoff: date, slot: int>>"),
            assemble=lambda cells: resolve_series_as_of(
                cells, all_codes, loaded_years, cutoffs
            ),
        )

    def _saves_to_load(self, codes: list[str], years: Sequence[int]) -> DataFrame:
        code = col("kpi_code")
        # The flags control imputation, so load them even if the catalog does not classify them.
        required = sorted(
            {*codes, self.policy.submitted_flag, self.policy.governance_flag}
        )
        other_codes = sorted({*self.indicators.classified} - {*required})
        if self.registered_only or not other_codes:
            return self.values.where(code.isin(required))
        # Other codes only determine panel membership, so skip their history and merge them into one.
        is_membership_save = code.isin(other_codes) & col("kpi_year").isin(*years)
        merged_code = when(code.isin(required), code).otherwise(other_codes[0])
        return self.values.where(code.isin(required) | is_membership_save).withColumn(
            "kpi_code", merged_code
        )

    def _rows(
        self,
        series: DataFrame,
        codes: list[str],
        slots: Column,
        assemble: Callable | None = None,
    ) -> DataFrame:
        """Explode each entity record into one row per slot in which the entity is in the panel."""
        carried = {
            f"carried_{i}": table.where(col("kpi_code").isin(codes))
            for i, table in enumerate(self.carried)
        }
        records = _build_entity_records(series, self.registry, carried, assemble)
        if self.registered_only:
            records = records.where("registered")
        else:
            slots = F.filter(
                slots, lambda x: col("registered") | self._has_answered(x["slot"])
            )
        reported = col("reported")
        derived_cols = {
            "entries": self._entries(codes, carried),
            "submitted": reported[self.policy.submitted_flag],
            "submitted_governance": reported[self.policy.governance_flag],
        }
        return (
            records.withColumns(derived_cols)
            .drop(*carried)
            .select("*", inline(slots))
            .selectExpr(
                "* EXCEPT (reported, submitted, submitted_governance)",
                "submitted[slot] <=> 1 AS submitted",
                "submitted_governance[slot] <=> 1 AS submitted_governance",
            )
        )

    def _has_answered(self, slot: Column) -> Column:
        classified = typed_literal(self.indicators.classified, "array<string>")
        return exists(
            map_entries("reported"),
            lambda entry: (
                entry["value"][slot].isNotNull()
                & array_contains(classified, entry["key"])
            ),
        )

    def _entries(self, codes: list[str], carried: Mapping[str, DataFrame]) -> Column:
        def build_entry(code: Column, family: Column, series: Column) -> Column:
            return struct(
                code.alias("kpi_code"), family.alias("family"), series.alias("series")
            )

        # map_zip_with returns the keys of both maps, starting with the first map's keys in order.
        zipped = map_zip_with(
            self.indicators.family_map(codes), "reported", build_entry
        )
        for name, table in carried.items():
            zipped = _merge_struct_fields(
                zipped, col(name), table.drop(*SERIES_KEY).columns
            )
        return F.slice(map_values(zipped), 1, len(codes))


def spread(rows: DataFrame) -> DataFrame:
    """Explode panel rows into cells with ``kpi_code``, ``family``, ``series`` and ``number``."""
    cells = rows.selectExpr("* EXCEPT (entries)", "inline(entries)")
    return cells.withColumn("number", lag_number(0))


def _merge_struct_fields(entries: Column, lookup: Column, fields: list[str]) -> Column:
    """Add ``fields`` to each struct in the map ``entries`` from the same key in ``lookup``."""

    def add_fields(code: Column, entry: Column, lookup_entry: Column) -> Column:
        for field in fields:
            entry = entry.withField(field, lookup_entry[field])
        return entry

    return map_zip_with(entries, lookup, add_fields)


def _collect_map_by_code(name: str) -> Column:
    pairs = expr(
        f"collect_list(struct(kpi_code, {name})) FILTER (WHERE {name} IS NOT NULL)"
    )
    return map_from_entries(pairs)


def _build_entity_records(
    series: DataFrame,
    registry: DataFrame,
    carried: Mapping[str, DataFrame],
    assemble: Callable | None = None,
) -> DataFrame:
    """Return one row per entity: registry columns, plus ``reported`` and ``carried`` maps by code.

    If ``series`` holds partial series, ``assemble`` combines them after repartitioning by entity.
    """
    # Union the registry into the aggregation to avoid a join. Partial aggregation would not reduce
    # the data, so repartition first and aggregate within each partition.
    rows = series.unionByName(normalize_registry(registry), allowMissingColumns=True)
    if assemble:
        # Rows stay partitioned by entity, so another shuffle is needed only for carried tables.
        rows = assemble(rows.repartition("doncode"))
    for name, table in carried.items():
        packed = table.select(
            *SERIES_KEY, struct(*table.drop(*SERIES_KEY).columns).alias(name)
        )
        rows = rows.unionByName(packed, allowMissingColumns=True)
    return (
        rows.repartition("doncode")
        .groupBy("doncode")
        .agg(
            expr("count(registered) > 0 AS registered"),
            *[
                expr(f"max({name}) AS {name}")
                for name in ("nso_don_name", "zone", "iso_3")
            ],
            _collect_map_by_code("series").alias("reported"),
            *[_collect_map_by_code(name).alias(name) for name in carried],
        )
    )
