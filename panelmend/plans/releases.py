"""Jobs that prepare a release and publish it."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelmend.functions.codes import CELL_KEY, SERIES_KEY
from panelmend.functions.frames import is_in_numbers
from panelmend.functions.times import parse_utc_timestamp
from panelmend.operators import attempts, changes, release, variants, wide
from panelmend.operators.panel import Panel
from panelmend.operators.published import (
    list_published_measures,
    build_rollback_changes,
)
from panelmend.policy import (
    DEFAULT_POLICY,
    FIRST_RELEASED_YEAR,
    RELEASE_YEAR,
    SETTLED_YEAR,
    Policy,
    span,
)
from panelmend.service.calls import Service
from panelmend.session import run_concurrently
from panelmend.sinks.publisher import (
    UNNAMED_ANALYST,
    Publisher,
    Target,
    build_publish_query,
)
from panelmend.sinks.table import Table, resolve_output_folder, get_output_table
from panelmend.sources.replies import PUBLISHED_ENDPOINT
from panelmend.sources.tables import (
    ATTEMPTS,
    FORCED,
    OVERRIDES,
    PANEL_TABLES,
    PUBLISHED,
    REPLIES,
    VALUES,
    Edition,
    Inputs,
)
from panelmend.sources.unpacking import unpack

SCRATCH_TARGET = Target()

# Used in place of the year in the name of a rollback run.
_ROLLBACK = "rollback"


def prepare_release(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return every cell of a year as an integer, tagged as reported or imputed.

    Blanks are included and overrides are not applied. ``method`` shows how each value was derived.
    """
    prepared_df = release.prepare(Inputs(spark, data_dir, policy).panel(), [year])
    return prepared_df.select(*CELL_KEY, "family", "value", "source", "method")


def apply_overrides(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply analyst overrides to the prepared release, using the latest override for each cell."""
    inputs = Inputs(spark, data_dir, policy)
    corrected_df = release.build_corrected_release(
        inputs.panel(), inputs.read(OVERRIDES), year
    )
    return corrected_df.select(*CELL_KEY, "value", "source", "method")


def release_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Pivot the corrected release to one row per entity, with a value and a source per measure."""
    inputs = Inputs(spark, data_dir, policy)
    panel = inputs.panel()
    corrected_df = release.build_corrected_release(panel, inputs.read(OVERRIDES), year)
    return wide.pivot_release(
        corrected_df, panel.indicators.measures, policy.measure_layout
    )


def backfill_releases(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_RELEASED_YEAR,
    year: int = RELEASE_YEAR,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Recompute the releases for a range of years in one pass, each from reported values only.

    Overwrites only those years' partitions of the ``releases`` table.
    """
    years = span(first_year, year)
    panel = Inputs(spark, data_dir, policy).checked(*PANEL_TABLES).panel()
    cells_df = release.prepare(panel, years).select(
        *CELL_KEY, "value", "source", "method"
    )
    return get_output_table(spark, out, "releases", ["kpi_year"]).replace_years(
        cells_df, years
    )


def publish_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    analyst: str = UNNAMED_ANALYST,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the URL-encoded request for each changed cell, for an external client to send."""
    inputs = Inputs(spark, data_dir, policy)
    changes_df = changes.get_change_set(
        _compare_with_published(inputs, inputs.read(PUBLISHED), year)
    )
    return changes_df.select(*SERIES_KEY, build_publish_query(analyst).alias("request"))


def incremental_release(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    analyst: str = UNNAMED_ANALYST,
    target: Target = SCRATCH_TARGET,
    force: bool = False,
    hold: bool = False,
    approve: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Impute a year's missing values, apply overrides and publish the changed cells (main job).

    Returns the change set, which is stored and its estimated send time reported before anything is
    sent. It is computed against the latest published table plus the target's subsequent posts, so
    a rerun, or a restart after an interruption, sends only the cells that still differ.

    With ``force``, the entities in ``forced_entities`` are imputed regardless of what they
    submitted. With ``hold``, the job stops after storing the change set. Passing that run's name as
    ``approve`` then sends exactly the reviewed cells, ignoring any values saved since.
    """
    required_tables = [
        *PANEL_TABLES,
        OVERRIDES,
        PUBLISHED,
        *([FORCED] if force else []),
    ]
    inputs = Inputs(spark, data_dir, policy).checked(*required_tables)
    publisher = Publisher.open(spark, target, analyst)
    if approve:
        return publisher.held_run(year, approve).approve()
    panel, published_df = run_concurrently(
        spark, inputs.panel, lambda: publisher.published(inputs.read(PUBLISHED))
    )
    forced_df = inputs.read(FORCED) if force else None
    compared_df = changes.compare_corrected(
        panel, inputs.read(OVERRIDES), published_df, year, forced_df
    )
    return publisher.start_run(year).release(changes.get_change_set(compared_df), hold)


def release_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    run_time: str | None = None,
    analyst: str = UNNAMED_ANALYST,
    target: Target = SCRATCH_TARGET,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish a point-in-time release, as of ``run_time``, to a table shared with other writers.

    ``run_time`` is an ISO date or timestamp in UTC; if omitted, no cutoff applies. Accepted posts
    in ``post_attempts`` that are new to the target are first merged into its published state. As a
    result, values that other writers overwrote are resent, and values they already fixed are not.
    """
    inputs = Inputs(spark, data_dir, policy).checked(
        *PANEL_TABLES, OVERRIDES, PUBLISHED, ATTEMPTS
    )

    def read_as_of(table: str, time_column: str) -> DataFrame:
        df = inputs.read(table)
        return (
            df.where(col(time_column) < parse_utc_timestamp(run_time))
            if run_time
            else df
        )

    panel = replace(inputs.panel(), values=read_as_of(VALUES, "saved_at"))
    publisher = Publisher.open(spark, target, analyst)
    publisher.published(inputs.read(PUBLISHED))
    published_df = publisher.absorb(
        read_as_of(ATTEMPTS, "posted_at").where(col("kpi_year") == year)
    )
    compared_df = changes.compare_corrected(
        panel, read_as_of(OVERRIDES, "entered_at"), published_df, year
    )
    return publisher.start_run(year).release(changes.get_change_set(compared_df))


def recurring_release(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    run_times: Sequence[str] = ("2024-07-01", "2024-08-01"),
    analyst: str = UNNAMED_ANALYST,
    target: Target = SCRATCH_TARGET,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Catch up a target by running ``release_as_of`` for each of ``run_times``, then as of now.

    Returns the changes of each ``run``, numbered from 1. Completed run times are checkpointed in
    the target, so a rerun never reverts it to an earlier state.
    """
    target_folder = resolve_output_folder(spark, target.folder, target.environment)
    target = replace(target, folder=target_folder.path)
    change_dfs = []
    for run_number, run_time in enumerate([*run_times, None], start=1):
        checkpoint = (
            target_folder / "schedule" / f"{year}_{quote(run_time or '', safe='')}"
        )
        if not checkpoint.exists():
            release_kwargs = {
                "year": year,
                "analyst": analyst,
                "target": target,
                "policy": policy,
            }
            changes_df = release_as_of(
                spark, data_dir, run_time=run_time, **release_kwargs
            )
            change_dfs.append(changes_df.select(lit(run_number).alias("run"), "*"))
            if run_time:
                checkpoint.write_text(run_time)
    return reduce(DataFrame.union, change_dfs)


def rollback_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[int] = (),
    begun_since: str = "2024-08-01",
    begun_before: str = "2024-10-01",
    analyst: str = UNNAMED_ANALYST,
    target: Target = SCRATCH_TARGET,
    hold: bool = False,
    approve: str | None = None,
) -> DataFrame:
    """Roll back faulty runs by restoring the values that would be published without them.

    Covers all years. Runs are selected by the IDs in ``runs`` or, if it is empty, by start time in
    the given UTC range. Cells that another run has since updated are skipped. The rollback is
    stored, held, sent and logged like any release, and the rolled-back runs' records are kept.
    """
    inputs = Inputs(spark, data_dir).checked(PUBLISHED, ATTEMPTS)
    published_df = inputs.read(PUBLISHED)
    attempts_df = inputs.read(ATTEMPTS)
    faulty_runs_df = attempts.get_runs_started_between(
        attempts_df, parse_utc_timestamp(begun_since), parse_utc_timestamp(begun_before)
    )
    if runs:
        faulty_runs_df = (
            attempts_df.where(is_in_numbers("run_id", runs)).select("run_id").distinct()
        )
    publisher = Publisher.open(spark, target, analyst)
    if approve:
        return publisher.held_run(_ROLLBACK, approve).approve()
    publisher.published(published_df)
    rollback_df = build_rollback_changes(
        published_df, attempts_df, faulty_runs_df, publisher.absorb(attempts_df)
    )
    return publisher.start_run(_ROLLBACK).release(rollback_df, hold)


def release_without_zeros(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    analyst: str = UNNAMED_ANALYST,
    target: Target = SCRATCH_TARGET,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the changed cells, withholding any that would introduce a new zero.

    Returns every cell with its published value after the run and its ``outcome``: ``unchanged``,
    ``withheld``, ``sent``, or ``failed`` if the service rejected it.
    """
    inputs = Inputs(spark, data_dir, policy).checked(
        *PANEL_TABLES, OVERRIDES, PUBLISHED
    )
    publisher = Publisher.open(spark, target, analyst)
    compared_df = _compare_with_published(
        inputs, publisher.published(inputs.read(PUBLISHED)), year
    )
    run = publisher.start_run(year)
    preview_df = run.keep("preview", compared_df)
    run.release(changes.get_change_set(preview_df.where(~changes.is_new_zero())))
    return changes.apply_send_outcomes(preview_df, run.outcomes())


def refresh_published_year(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = SETTLED_YEAR,
    analyst: str = UNNAMED_ANALYST,
    target: Target = SCRATCH_TARGET,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh a published year, limited to the measures already published for it.

    Overrides are not applied. The run stores a ``preview`` of all cells. Returns the change set.
    """
    inputs = Inputs(spark, data_dir, policy).checked(*PANEL_TABLES, PUBLISHED)
    publisher = Publisher.open(spark, target, analyst)
    published_df = publisher.published(inputs.read(PUBLISHED))
    panel = changes.join_published(inputs.panel(), published_df, year)
    measures = list_published_measures(published_df, panel.indicators.measures, year)
    run = publisher.start_run(year)
    preview_df = run.keep(
        "preview",
        changes.compare_to_published(release.prepare(panel, [year], measures)),
    )
    return run.release(changes.get_change_set(preview_df))


def full_release(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = SETTLED_YEAR,
    analyst: str = UNNAMED_ANALYST,
    target: Target = SCRATCH_TARGET,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Impute column by column and publish every cell of a year, including blanks (unattended job).

    No diff is computed and no overrides are applied. The cells overwrite that year's partition of
    the target's ``full_release`` table, and their count and estimated send time are reported
    before sending.
    """
    panel = Inputs(spark, data_dir, policy).checked(*PANEL_TABLES).panel()
    publisher = Publisher.open(spark, target, analyst)
    imputed_df = release.add_value_and_source(
        variants.impute_with_column_gate(panel, policy.long_window(year))
    )
    cells_df = Table(publisher.folder / "full_release", ["kpi_year"]).replace_years(
        changes.with_published_codes(imputed_df).select(*CELL_KEY, "value", "source"),
        [year],
    )
    run = publisher.start_run(year)
    run.announce(cells_df)
    run.send(cells_df)
    return cells_df


def release_from_replies(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    analyst: str = UNNAMED_ANALYST,
    target: Target = SCRATCH_TARGET,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run a release end to end, from one pull's raw JSON responses to the published changes.

    The catalog, registry, saved and published values all come from the responses. Invalid
    responses go to the target's ``quarantine`` table with a reason, and their data is treated as
    missing. Overrides are not applied.
    """
    replies_df = Inputs(spark, data_dir).checked(REPLIES).read(REPLIES)
    publisher = Publisher.open(spark, target, analyst)
    panel, published_df = _load_panel_and_published(replies_df, publisher, policy)
    prepared_df = release.prepare(
        changes.join_published(panel, published_df, year), [year]
    )
    compared_df = changes.compare_to_published(prepared_df)
    return publisher.start_run(year).release(changes.get_change_set(compared_df))


def reviewed_release(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    analyst: str = UNNAMED_ANALYST,
    target: Target = SCRATCH_TARGET,
    hold: bool = False,
    approve: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the full analyst workflow on a new pull: impute, force, override, review and publish.

    The pull is unpacked into input tables under the target's ``pulls`` folder. Overrides and forced
    entities come from ``data_dir``. Before sending, the run stores the change report (also
    returned), its ``impact`` on each total and the estimated send time. With ``hold``, the job
    stops there; passing that run's name as ``approve`` then sends the reviewed changes.
    """
    inputs = Inputs(spark, data_dir).checked(REPLIES, OVERRIDES, FORCED)
    publisher = Publisher.open(spark, target, analyst)
    if approve:
        return publisher.held_run(year, approve).approve()
    panel, published_df = _load_panel_and_published(
        inputs.read(REPLIES), publisher, policy
    )
    run = publisher.start_run(year)
    panel = changes.join_published_and_previous(panel, published_df, year)
    cells_df = release.build_corrected_release(
        panel, inputs.read(OVERRIDES), year, None, inputs.read(FORCED)
    )
    preview_columns = [
        *CELL_KEY,
        "value",
        "source",
        "method",
        "published_value",
        "previous_value",
    ]
    cells_df = run.keep("preview", cells_df.select(preview_columns))
    run.keep(
        "impact",
        changes.impact_on_totals(cells_df, published_df, panel.indicators, year),
    )
    return run.release(changes.describe_changes(cells_df), hold)


def publish_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    analyst: str = UNNAMED_ANALYST,
    seconds_per_cell: float = 0,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate a release by replaying the service's recorded responses, and store every outcome.

    The change set goes through the real sender, with no network calls and, by default, no rate
    limit. Each cell gets the response to its latest recorded attempt, or is accepted if it has
    none. ``stored_value`` is the published value after the run; a rerun with the same ``out``
    sends exactly the cells that were rejected.
    """
    inputs = Inputs(spark, data_dir, policy).checked(
        *PANEL_TABLES, OVERRIDES, PUBLISHED, ATTEMPTS
    )
    target = Target(out, service=Service.rehearsal(seconds_per_cell))
    publisher = Publisher.open(spark, target, analyst)
    compared_df = _compare_with_published(
        inputs, publisher.published(inputs.read(PUBLISHED)), year
    )
    recorded_replies_df = attempts.get_latest_attempts(
        inputs.read(ATTEMPTS).where(col("kpi_year") == year), "status", "message"
    ).selectExpr(*CELL_KEY, "struct(status, message AS body) AS recorded")
    run = publisher.start_run(year)
    changes_df = run.release(
        changes.get_change_set(compared_df).join(recorded_replies_df, CELL_KEY, "left")
    )
    outcomes_df = run.outcomes().select(*CELL_KEY, "status", "message")
    is_accepted = attempts.is_accepted()
    return changes_df.join(outcomes_df, CELL_KEY).select(
        *CELL_KEY,
        "value",
        "status",
        "message",
        is_accepted.alias("accepted"),
        changes.public_value(is_accepted).alias("stored_value"),
    )


def _load_panel_and_published(
    replies_df: DataFrame, publisher: Publisher, policy: Policy
) -> tuple[Panel, DataFrame]:
    """Unpack a pull and return its panel and its published values, updated with later posts."""
    edition = Edition.of(replies_df)
    pull_folder = publisher.folder / "pulls" / edition.checksum
    pull_inputs = Inputs(replies_df.sparkSession, pull_folder.path, policy)
    unpack(replies_df, edition, pull_inputs, Table(publisher.folder / "quarantine"))
    published_replies_df = replies_df.where(
        (col("endpoint") == PUBLISHED_ENDPOINT) & attempts.is_accepted()
    )
    return pull_inputs.panel(), publisher.published(
        pull_inputs.read(PUBLISHED), Edition.of(published_replies_df)
    )


def _compare_with_published(
    inputs: Inputs, published_df: DataFrame, year: int
) -> DataFrame:
    return changes.compare_corrected(
        inputs.panel(), inputs.read(OVERRIDES), published_df, year
    )
