"""Streaming jobs that process the outcomes of publish attempts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from panelmend.folders import Location
from panelmend.functions.codes import CELL_KEY, PUBLISHED_SUFFIX, plain_code
from panelmend.functions.times import MICROS_PER_HOUR, period_start
from panelmend.operators import attempts, cells, published
from panelmend.session import run_concurrently
from panelmend.sinks.table import Table
from panelmend.sources.tables import ATTEMPTS, PUBLISHED, VALUES, Inputs
from panelmend.streaming.ledger import Ledger
from panelmend.streaming.runner import CATCH_UP, Schedule, get_stream_folder


def stream_merge_published(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Upsert accepted posts into the ``replica`` table of published values.

    An older post that arrives late never overwrites a newer one.
    """
    inputs = Inputs(spark, data_dir).checked(PUBLISHED, ATTEMPTS)
    folder = get_stream_folder(spark, out, "stream_merge_published")
    # Rows from the initial snapshot have null attempt columns, so any post takes precedence.
    replica_table = Table(
        folder / "replica",
        ["kpi_year"],
        key=CELL_KEY,
        precedence=attempts.ATTEMPT_ORDER,
    )
    if not replica_table.exists():
        replica_table.replace(
            published.deduplicate_published(inputs.read(PUBLISHED)).selectExpr(
                *CELL_KEY,
                "CAST(NULL AS timestamp) AS posted_at",
                "CAST(NULL AS bigint) AS attempt_id",
                "value",
            )
        )

    def upsert_batch(accepted_df: DataFrame, batch_id: int) -> None:
        replica_table.upsert(
            attempts.get_latest_attempts(accepted_df, "value"), batch_id
        )

    attempts_stream = inputs.stream(ATTEMPTS, schedule.files_per_batch)
    schedule.run(attempts_stream.where(attempts.is_accepted()), upsert_batch, folder)
    return replica_table.read().select(*CELL_KEY, "value", "attempt_id")


def stream_failure_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Count publish attempts and failures per UTC hour in the ``hours`` table, to detect outages.

    Each batch adds its new attempts to their event-time hour, no matter how late they arrive.
    """
    inputs = Inputs(spark, data_dir).checked(ATTEMPTS)
    folder = get_stream_folder(spark, out, "stream_failure_rates")
    ledger = Ledger(folder / "attempts", "attempt_id", "posted_at")
    hours_table = Table(folder / "hours")
    count_conditions = {
        "attempts": lit(True),
        "failures": ~attempts.is_accepted(),
        "no_replies": isnull("status"),
    }

    def update_hourly_counts(attempts_df: DataFrame, batch_id: int) -> None:
        counts_df = ledger.admit(attempts_df, batch_id).select(
            period_start("posted_at", MICROS_PER_HOUR).alias("hour_start"),
            *[
                condition.cast("bigint").alias(name)
                for name, condition in count_conditions.items()
            ],
        )
        if hours_table.exists():
            counts_df = counts_df.unionByName(
                hours_table.read().select(counts_df.columns)
            )
        totals_df = counts_df.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in count_conditions]
        )
        hours_table.replace(
            totals_df.withColumn("failure_rate", expr("failures / attempts")), batch_id
        )

    attempts_stream = inputs.stream(ATTEMPTS, schedule.files_per_batch)
    schedule.run(
        attempts_stream.select("attempt_id", "posted_at", "status"),
        update_hourly_counts,
        folder,
    )
    return hours_table.read()


def stream_publish_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    within_hours: int = 168,
    out: str | None = None,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Join saves to the accepted posts for the same cell that follow within ``within_hours``.

    The default interval matches the weekly refresh. A pair is appended to the ``pairs`` table in
    the batch where the second of its two rows arrives.
    """
    inputs = Inputs(spark, data_dir).checked(VALUES, ATTEMPTS)
    folder = get_stream_folder(spark, out, f"stream_publish_lag_{within_hours}h")
    # Every pass over a batch scans both inputs, so a shared ledger records both in a single pass.
    ledger = Ledger(folder / "events", "id", "happened_at", kind_column="is_post")
    pairs_table = Table(folder / "pairs")
    if pairs_table.exists() and not ledger.table.exists():
        _migrate_legacy_ledgers(folder, ledger, pairs_table.last_batch())
    within_micros = within_hours * MICROS_PER_HOUR
    saves_stream = cells.filter_non_blank_saves(
        inputs.stream(VALUES, schedule.files_per_batch)
    ).select("seq", *CELL_KEY, "saved_at")
    posts_stream = (
        inputs.stream(ATTEMPTS, schedule.files_per_batch)
        .where(attempts.is_accepted() & col("kpi_code").endswith(PUBLISHED_SUFFIX))
        .withColumn("kpi_code", plain_code())
        .select("attempt_id", *CELL_KEY, "posted_at")
    )

    def join_batch(events_df: DataFrame, batch_id: int) -> None:
        new_entries_df = ledger.admit(_to_ledger_entries(events_df), batch_id)
        new_saves_df = _select_saves(new_entries_df)
        new_posts_df = _select_posts(new_entries_df)

        def join_new_posts() -> DataFrame:
            candidate_saves_df = _select_saves(
                ledger.near(new_posts_df, "posted_at", within_micros)
            )
            return attempts.posts_after_saves(
                candidate_saves_df, new_posts_df, within_micros
            )

        def join_earlier_posts() -> DataFrame:
            candidate_posts_df = _select_posts(
                ledger.earlier_near(new_saves_df, "saved_at", within_micros)
            )
            return attempts.posts_after_saves(
                new_saves_df, candidate_posts_df, within_micros
            )

        joins = (
            [join_new_posts, join_earlier_posts]
            if pairs_table.exists()
            else [join_new_posts]
        )
        pairs_table.append(
            reduce(DataFrame.union, run_concurrently(spark, *joins)), batch_id
        )

    schedule.run(
        saves_stream.unionByName(posts_stream, allowMissingColumns=True),
        join_batch,
        folder,
    )
    return pairs_table.read()


def _to_ledger_entries(events_df: DataFrame) -> DataFrame:
    return events_df.selectExpr(
        "attempt_id IS NOT NULL AS is_post",
        "coalesce(seq, attempt_id) AS id",
        *CELL_KEY,
        "coalesce(saved_at, posted_at) AS happened_at",
    ).dropna()


def _select_saves(entries: DataFrame) -> DataFrame:
    return entries.where("NOT is_post").selectExpr(
        "id AS seq", *CELL_KEY, "happened_at AS saved_at"
    )


def _select_posts(entries: DataFrame) -> DataFrame:
    posts_df = entries.where("is_post")
    return posts_df.selectExpr(
        "id AS attempt_id", *CELL_KEY, "happened_at AS posted_at"
    )


def _migrate_legacy_ledgers(
    folder: Location, ledger: Ledger, last_joined_batch_id: int
) -> None:
    """Merge the legacy ``saves`` and ``posts`` ledgers into ``ledger`` so the stream can resume.

    A batch they committed after ``last_joined_batch_id`` is excluded, as the stream will replay it.
    """
    saves_df, posts_df = [
        (
            table.read()
            if table.has_taken(last_joined_batch_id)
            else table.before_last_write()
        )
        for table in (Table(folder / "saves"), Table(folder / "posts"))
    ]
    ledger.record(
        _to_ledger_entries(saves_df.unionByName(posts_df, allowMissingColumns=True)),
        last_joined_batch_id,
    )
