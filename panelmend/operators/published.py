"""Operators on the published table: yearly snapshots, upserts, rollbacks and version history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, inline, struct

from panelmend.functions.codes import CELL_KEY, PUBLISHED_SUFFIX, plain_code
from panelmend.functions.frames import typed_literal
from panelmend.operators.attempts import ATTEMPT_ORDER, is_accepted, get_latest_accepted
from panelmend.operators.release import SOURCE_IMPUTED
from panelmend.operators.skew import HotKeys


def deduplicate_published(published: DataFrame) -> DataFrame:
    """Keep one row per cell: the first with a non-null value, or the first if all are null."""
    return (
        published.where("doncode IS NOT NULL")
        .groupBy(*CELL_KEY)
        .agg(
            expr("min_by(value, seq) FILTER (WHERE value IS NOT NULL) AS value"),
            expr("min_by(source, struct(value IS NULL, seq)) AS source"),
        )
    )


def is_published_measure(measures: Sequence[str]) -> Column:
    """Return whether a row's code is the published code of one of ``measures``."""
    return col("kpi_code").isin([measure + PUBLISHED_SUFFIX for measure in measures])


def filter_published_measures(
    published: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Filter published rows to ``measures`` and strip the published suffix from their codes."""
    return published.where(is_published_measure(measures)).withColumn(
        "kpi_code", plain_code()
    )


def get_snapshot(published: DataFrame, measures: Sequence[str], year: int) -> DataFrame:
    """Return the published value and source tag of each non-null ``measures`` cell in ``year``."""
    rows = filter_published_measures(published, measures).where(col("kpi_year") == year)
    cells = deduplicate_published(rows.where("value IS NOT NULL"))
    return cells.selectExpr(
        *CELL_KEY, "value AS published_value", "source AS published_source"
    )


def list_published_measures(
    published: DataFrame, measures: Sequence[str], year: int
) -> list[str]:
    """Return the ``measures`` that have at least one non-null published value in ``year``."""
    rows = filter_published_measures(published, measures).where(col("kpi_year") == year)
    codes = rows.dropna(subset=["doncode", "value"]).select("kpi_code").distinct()
    return sorted(row.kpi_code for row in codes.collect())


def get_snapshots_with_fallback(
    published: DataFrame,
    measures: Sequence[str],
    years: Sequence[int],
    fallback_year: int,
) -> DataFrame:
    """Return each requested year's published cells, using ``fallback_year`` if it has no rows."""
    rows = filter_published_measures(published, measures)
    year_col = col("kpi_year")
    distinct_years = rows.where(year_col.isin(*years)).select(year_col).distinct()
    available_years = {row.kpi_year for row in distinct_years.collect()}
    year_mapping = {
        year: year if year in available_years else fallback_year for year in years
    }
    requests = typed_literal(
        [
            {
                "requested_year": year,
                "read_year": read_year,
                "fallback": year not in available_years,
            }
            for year, read_year in year_mapping.items()
        ],
        "array<struct<requested_year: int, read_year: int, fallback: boolean>>",
    )
    return (
        deduplicate_published(rows.where(year_col.isin(*year_mapping.values())))
        .select(*CELL_KEY, "value", inline(requests))
        .where("kpi_year = read_year")
        .select("requested_year", *CELL_KEY, "value", "fallback")
    )


def merge_accepted_posts(published: DataFrame, attempts: DataFrame) -> DataFrame:
    """Upsert each cell's latest accepted post into the table; ``action`` records the outcome."""
    payload = struct("value", "source")
    existing = deduplicate_published(published).select(
        *CELL_KEY, payload.alias("listed")
    )
    updates = get_latest_accepted(attempts).select(*CELL_KEY, payload.alias("posted"))
    return existing.join(updates, CELL_KEY, "full").selectExpr(
        *CELL_KEY,
        "coalesce(posted, listed).value AS value",
        "coalesce(posted, listed).source AS source",
        """CASE WHEN posted IS NULL THEN 'kept'
                WHEN listed IS NULL THEN 'inserted'
                WHEN posted.value <=> listed.value THEN 'confirmed'
                ELSE 'updated' END AS action""",
    )


def attempts_to_published_rows(attempts: DataFrame) -> DataFrame:
    """Convert each cell's latest accepted post to the schema of the published table."""
    return get_latest_accepted(attempts).selectExpr(
        "attempt_id AS seq", *CELL_KEY, "value", "source"
    )


def build_rollback_changes(
    published: DataFrame,
    attempts: DataFrame,
    withdrawn_runs: DataFrame,
    current_published: DataFrame,
) -> DataFrame:
    """Build the changes that roll back ``withdrawn_runs``, with the ``run_id`` that set each cell.

    A cell reverts to its latest accepted post from a run that was not withdrawn, falling back to
    its value in ``published`` and then to null. It is skipped unless ``current_published`` still
    holds the withdrawn value.
    """
    accepted = attempts.where(is_accepted())
    withdrawn_flags = withdrawn_runs.selectExpr("run_id", "true AS withdrawn")
    order_sql = ", ".join(ATTEMPT_ORDER)
    post_sql = (
        f"struct({order_sql}, run_id, withdrawn, struct(value, source) AS content)"
    )
    affected_cells = (
        HotKeys.find(accepted, ["run_id"])
        .join(accepted, withdrawn_flags, "left", spread_by="attempt_id")
        .groupBy(*CELL_KEY)
        .agg(
            expr(f"max({post_sql}) AS last"),
            expr(f"max({post_sql}) FILTER (WHERE withdrawn IS NULL) AS standing"),
        )
        .where("last.withdrawn")
    )
    baseline = deduplicate_published(published).selectExpr(
        *CELL_KEY, "struct(value, source) AS listed"
    )
    current = deduplicate_published(current_published).selectExpr(
        *CELL_KEY, "value AS published_value"
    )
    blank_sql = f"struct(CAST(NULL AS bigint) AS value, '{SOURCE_IMPUTED}' AS source)"
    return (
        affected_cells.join(baseline, CELL_KEY, "left")
        .join(current, CELL_KEY, "left")
        .withColumn(
            "restored", expr(f"coalesce(standing.content, listed, {blank_sql})")
        )
        .where(
            "published_value <=> last.content.value AND NOT published_value <=> restored.value"
        )
        .select(*CELL_KEY, "restored.*", "published_value", "last.run_id")
    )


def build_version_history(published: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell's published values and their validity periods.

    The value in ``published`` is version 0. Each accepted post that changes it adds a version.
    """
    accepted = attempts.where(is_accepted())
    posts = accepted.select(*CELL_KEY, "value", "run_id", *ATTEMPT_ORDER).distinct()
    # Baseline rows have no timestamp or attempt ID, so their all-null ordering struct sorts first.
    events = (
        deduplicate_published(published)
        .drop("source")
        .unionByName(posts, allowMissingColumns=True)
        .select(*CELL_KEY, "value", "run_id", struct(*ATTEMPT_ORDER).alias("turn"))
    )
    posted_at = col("turn.posted_at")
    return (
        HotKeys.find(accepted, CELL_KEY)
        .in_order(events, ["turn"])
        .with_previous("before", struct("value"))
        .where("before IS NULL OR NOT before.value <=> value")
        .with_position("version", counted=posted_at.isNotNull())
        .with_next("valid_to", posted_at)
        .result()
        .select(
            *CELL_KEY,
            col("version").cast("int"),
            "value",
            "run_id",
            posted_at.alias("valid_from"),
            "valid_to",
        )
    )


def reconcile_logs(log_records: DataFrame, published: DataFrame) -> DataFrame:
    """Compare each cell's latest logged value with its published value."""
    latest = F.max(struct("run_at", "path", "position", "value"))
    logged = log_records.groupBy(*CELL_KEY).agg(
        latest["value"].alias("logged_value"),
        latest["run_at"].alias("logged_at"),
        count_distinct("path").alias("log_files"),
    )
    published_cells = deduplicate_published(published).selectExpr(
        *CELL_KEY, "value AS published_value", "true AS listed"
    )
    outcome = expr("""CASE WHEN listed IS NULL THEN 'absent'
                WHEN logged_value <=> published_value THEN 'match'
                ELSE 'differs' END""")
    return (
        logged.join(published_cells, CELL_KEY, "left")
        .withColumn("outcome", outcome)
        .drop("listed")
    )
