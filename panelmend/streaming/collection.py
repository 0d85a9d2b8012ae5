"""Streaming jobs for data collection, from raw replies and saved values to the prepared release."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, when

from panelmend.functions.codes import CELL_KEY
from panelmend.functions.parsing import has_text, number_of
from panelmend.operators import cells, release
from panelmend.operators.panel import Panel, normalize_registry
from panelmend.policy import DEFAULT_POLICY, RELEASE_YEAR, Policy
from panelmend.session import materialize, run_concurrently
from panelmend.sinks.table import Table
from panelmend.sources import replies
from panelmend.sources.tables import PANEL_TABLES, REGISTRY, REPLIES, VALUES, Inputs
from panelmend.streaming.buckets import BUCKET, EntityBuckets, build_pruning_filter
from panelmend.streaming.ledger import Ledger
from panelmend.streaming.runner import CATCH_UP, Schedule, get_stream_folder

# On a key conflict, keep the version of the cell that reached the source first.
_FIRST_SAVE_PRECEDENCE = ["-first_seq"]


def stream_ingest_replies(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Parse incoming replies into the ``observations`` and ``quarantine`` tables.

    Returns the counts of valid replies, invalid replies and elements per endpoint, code and year.
    """
    inputs = Inputs(spark, data_dir).checked(REPLIES)
    folder = get_stream_folder(spark, out, "stream_ingest_replies")
    ledger = Ledger(folder / "receipts", "reply_id", "fetched_at")
    observations_table = Table(folder / "observations", ["kpi_year"])
    quarantine_table = Table(folder / "quarantine")

    def ingest_batch(replies_df: DataFrame, batch_id: int) -> None:
        # Write the ledger last, so that a replayed batch treats the same replies as new.
        if not ledger.table.has_taken(batch_id):
            parsed_df = materialize(replies.parse_replies(ledger.unseen(replies_df)))
            run_concurrently(
                spark,
                lambda: observations_table.append(
                    replies.explode_observations(parsed_df), batch_id
                ),
                lambda: quarantine_table.append(
                    replies.get_rejected_replies(parsed_df), batch_id
                ),
            )
            ledger.record(replies.to_reply_metadata(parsed_df), batch_id)

    schedule.run(inputs.stream(REPLIES, schedule.files_per_batch), ingest_batch, folder)
    return replies.count_replies(ledger.table.read())


def stream_resolve_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Upsert one value per cell into ``cells``, handling duplicate and out-of-order saves."""
    inputs = Inputs(spark, data_dir).checked(VALUES)
    folder = get_stream_folder(spark, out, "stream_resolve_cells")
    cells_table = Table(
        folder / "cells", ["kpi_year"], key=CELL_KEY, precedence=_FIRST_SAVE_PRECEDENCE
    )

    def upsert_batch(saves_df: DataFrame, batch_id: int) -> None:
        cells_table.upsert(cells.resolve_cells(saves_df).drop("moment"), batch_id)

    schedule.run(inputs.stream(VALUES, schedule.files_per_batch), upsert_batch, folder)
    return cells_table.read()


def stream_release(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    out: str | None = None,
    schedule: Schedule = CATCH_UP,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update a year's prepared release incrementally as late reports arrive, avoiding full reruns.

    Each batch reads and recomputes only the affected entities. Changed cells are appended to
    ``changes`` and upserted into ``release``, which is returned.
    """
    inputs = Inputs(spark, data_dir, policy).checked(*PANEL_TABLES)
    indicators = inputs.indicators()
    registry_df = inputs.read(REGISTRY)
    codes = [*indicators.classified, policy.submitted_flag, policy.governance_flag]
    folder = get_stream_folder(spark, out, f"stream_release_{year}")
    buckets = EntityBuckets.of(folder, registry_df)
    get_bucketed_registry = cache(lambda: buckets.registry(registry_df))
    cells_table = buckets.table("cells", CELL_KEY, _FIRST_SAVE_PRECEDENCE)
    audit_log = Table(folder / "changes")
    release_table = buckets.table("release", CELL_KEY)

    def prepare_release(cells_df: DataFrame, entities_df: DataFrame) -> DataFrame:
        values_df = cells_df.selectExpr(
            *CELL_KEY, "first_seq AS seq", "cell_text AS value"
        )
        panel = Panel(values_df, entities_df, indicators, policy)
        return release.prepare(panel, [year]).select(
            *CELL_KEY, "value", "source", "method"
        )

    def update_release(saves_df: DataFrame, batch_id: int) -> None:
        resolved_df = cells.resolve_cells(saves_df).select(
            *CELL_KEY, "first_seq", "cell_text"
        )
        cells_table.upsert(buckets.arranged(resolved_df), batch_id)
        if release_table.exists():
            affected_df = cells_table.last_write().select(BUCKET, "doncode").distinct()
            pruning_filter = build_pruning_filter(affected_df)
            entities_df = (
                get_bucketed_registry()
                .where(pruning_filter)
                .join(affected_df, "doncode", "semi")
            )
            previous_df = (
                release_table.read(affected_df).where(pruning_filter).drop(BUCKET)
            )
            changed_df = prepare_release(
                cells_table.read(affected_df).where(pruning_filter), entities_df
            ).subtract(previous_df)
        else:
            changed_df = prepare_release(cells_table.read(), registry_df)
        audit_log.append(
            changed_df.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )
        release_table.upsert(
            buckets.arranged(audit_log.last_write().drop("batch")), batch_id
        )

    saves_stream = inputs.stream(VALUES, schedule.files_per_batch)
    schedule.run(
        cells.filter_non_blank_saves(saves_stream, codes, policy.window(year)),
        update_release,
        folder,
    )
    return release_table.read().drop(BUCKET)


def stream_submission_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    schedule: Schedule = CATCH_UP,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain running counts of started, submitted and validated entities per year and zone.

    The streaming state is one small row per entity and year, mirrored in the ``standings`` table.
    Each batch applies the deltas from its changed standings to ``progress``, which is returned.
    """
    inputs = Inputs(spark, data_dir).checked(REGISTRY, VALUES)
    registry_df = inputs.read(REGISTRY)
    folder = get_stream_folder(spark, out, "stream_submission_progress")
    key = ["doncode", "kpi_year"]
    buckets = EntityBuckets.of(folder, registry_df)
    entities_df = buckets.registry(registry_df)
    standings_table = buckets.table("standings", key)
    progress_table = Table(folder / "progress")
    flags = {"submitted": policy.submitted_flag, "validated": policy.validated_flag}

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        flag_deltas = [expr(f"IF({name} = 1, {sign}, 0) AS {name}") for name in flags]
        return df.select(
            *key, lit(sign).alias("started"), *flag_deltas, "last_saved_at"
        )

    def update_progress(updates_df: DataFrame, batch_id: int) -> None:
        if standings_table.has_taken(batch_id):
            # Spark commits its state only if the batch is consumed, even on a replay.
            updates_df.write.format("noop").mode("append").save()
        standings_table.upsert(buckets.arranged(updates_df), batch_id)
        current_df = standings_table.last_write()
        pruning_filter = build_pruning_filter(current_df)
        previous_df = standings_table.before_last_write(current_df.select(key)).where(
            pruning_filter
        )
        zones_df = normalize_registry(entities_df.where(pruning_filter)).select(
            "doncode", "zone"
        )
        counts_df = (
            to_deltas(current_df, 1)
            .union(to_deltas(previous_df, -1))
            .join(zones_df, "doncode")
            .drop("doncode")
        )
        if progress_table.exists():
            counts_df = counts_df.unionByName(progress_table.read())
        totals_df = counts_df.groupBy("kpi_year", "zone").agg(
            *[F.sum(name).alias(name) for name in ("started", *flags)],
            F.max("last_saved_at").alias("last_saved_at"),
        )
        progress_table.replace(totals_df, batch_id)

    standings_stream = (
        inputs.stream(VALUES, schedule.files_per_batch)
        .where("doncode IS NOT NULL")
        .groupBy(key)
        .agg(
            *[_first_number(code).alias(name) for name, code in flags.items()],
            F.max("saved_at").alias("last_saved_at"),
        )
    )
    schedule.run(standings_stream, update_progress, folder, output_mode="update")
    return progress_table.read()


def _first_number(code: str) -> Column:
    is_candidate = (col("kpi_code") == code) & has_text("value")
    return min_by(
        when(is_candidate, number_of("value")), when(is_candidate, col("seq"))
    )
