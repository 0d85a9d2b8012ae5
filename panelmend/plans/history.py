"""Jobs that report on publishing history: attempts, failures and published versions."""

from pyspark.sql import DataFrame, SparkSession

from panelmend.functions.codes import CELL_KEY, plain_code
from panelmend.operators import attempts, published
from panelmend.service.calls import SECONDS_PER_REQUEST
from panelmend.sinks.audit_log import AuditArchive
from panelmend.sinks.table import resolve_output_folder, get_output_table
from panelmend.sources import run_logs
from panelmend.sources.tables import ATTEMPTS, LOG_FILES, PUBLISHED, Inputs


def publish_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed publish attempt with its response and whether a later one succeeded."""
    attempts_df = Inputs(spark, data_dir).read(ATTEMPTS)
    failed_df = attempts.failures(attempts_df, "run_id", "status", "message")
    return failed_df.withColumn("kpi_code", plain_code()).select(
        "attempt_id", "run_id", *CELL_KEY, "status", "message", "recovered"
    )


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells whose latest attempt failed, with the payload to retry."""
    return attempts.get_failing_cells(Inputs(spark, data_dir).read(ATTEMPTS))


def run_summary(
    spark: SparkSession, data_dir: str, *, seconds_per_cell: float = SECONDS_PER_REQUEST
) -> DataFrame:
    """Summarize each run's size, duration, failures, longest outage and rate limit violations."""
    return attempts.summarize_runs(
        Inputs(spark, data_dir).read(ATTEMPTS), seconds_per_cell
    )


def write_audit_log(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Append each run's CSV logs (all attempts and successes only) to the archive and read it back.

    The archive is the ``audit_log`` folder. Earlier runs are kept, and no attempt is logged twice.
    """
    attempts_df = Inputs(spark, data_dir).checked(ATTEMPTS).read(ATTEMPTS)
    archive = AuditArchive(resolve_output_folder(spark, out, "audit_log") / "audit_log")
    archive.add(attempts_df)
    return archive.read()


def merge_published(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Upsert all accepted posts into the published values.

    Writes the result to the ``merged_published`` table; the input is not modified.
    """
    inputs = Inputs(spark, data_dir).checked(PUBLISHED, ATTEMPTS)
    merged_df = published.merge_accepted_posts(
        inputs.read(PUBLISHED), inputs.read(ATTEMPTS)
    )
    return get_output_table(spark, out, "merged_published", ["kpi_year"]).replace(
        merged_df
    )


def published_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each published cell with its validity period."""
    inputs = Inputs(spark, data_dir)
    return published.build_version_history(
        inputs.read(PUBLISHED), inputs.read(ATTEMPTS)
    )


def log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile legacy run logs with the published table, since a log may list failed cells."""
    inputs = Inputs(spark, data_dir)
    return published.reconcile_logs(
        run_logs.parse_records(inputs.read(LOG_FILES)), inputs.read(PUBLISHED)
    )
