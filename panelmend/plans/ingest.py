"""Jobs that ingest raw API responses and legacy logs into typed tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from panelmend.operators import cells
from panelmend.policy import DEFAULT_POLICY, RELEASE_YEAR, Policy
from panelmend.service.calls import Service
from panelmend.session import run_concurrently
from panelmend.sinks.table import Table, resolve_output_folder, get_output_table
from panelmend.sources import pull, replies, run_logs
from panelmend.sources.tables import LOG_FILES, REPLIES, VALUES, Edition, Inputs
from panelmend.sources.unpacking import PULLED_TABLES, unpack


def fetch_from_service(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Service,
    year: int = RELEASE_YEAR,
    pages: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Fetch all inputs for a year's release from the web service and land them in ``data_dir``.

    Unpublished values are included. Set ``pages`` only if the service paginates entities with a
    ``page`` parameter. A rerun makes only the requests that still have no valid response. Returns
    response counts showing the pull's progress.
    """
    page_ids_df = (
        spark.range(pages).toDF("page_id") if pages else pull.build_single_page(spark)
    )
    replies_df = pull.fetch_release_inputs(page_ids_df, service, data_dir, year, policy)
    return replies.count_replies(
        replies.to_reply_metadata(replies.validate_replies(replies_df))
    )


def unpack_pull(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write a pull's catalog, registry, saved and published values as input tables in ``out``.

    Once the analyst-maintained tables are added, ``out`` can be the ``data_dir`` of any other job.
    Invalid responses go to its ``quarantine`` table. Returns the row count of each table.
    """
    replies_df = _read_landed_replies(spark, data_dir)
    output_folder = resolve_output_folder(spark, out, "pull")
    tables = Inputs(spark, output_folder.path)
    unpack(
        replies_df, Edition.of(replies_df), tables, Table(output_folder / "quarantine")
    )
    count_dfs = [
        tables.read(table).select(lit(table).alias("table"), count("*").alias("rows"))
        for table in PULLED_TABLES
    ]
    return reduce(DataFrame.union, count_dfs)


def refetch_list(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the saved-value requests with no valid response, including those never attempted."""
    inputs = Inputs(spark, data_dir, policy)
    replies_df = inputs.read(REPLIES)
    required_requests_df = pull.build_value_requests(
        pull.get_known_pages(replies_df),
        replies.VALUES_ENDPOINT,
        inputs.indicators().classified,
        policy.window(year),
    )
    value_replies_df = replies_df.where(col("endpoint") == replies.VALUES_ENDPOINT)
    return pull.find_pending_requests(required_requests_df, value_replies_df).drop(
        "endpoint"
    )


def read_catalog(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Flatten the latest valid catalog response into the ``codebook`` table."""
    return get_output_table(spark, out, "codebook").replace(
        replies.extract_catalog(_read_landed_replies(spark, data_dir))
    )


def read_entities(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Combine the paginated entity listings into the ``registry`` table, one row per entity."""
    return get_output_table(spark, out, "registry").replace(
        replies.registry(_read_landed_replies(spark, data_dir))
    )


def read_observations(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Explode the value responses into the ``observations`` table, one row per array element.

    Invalid responses are written to ``rejected_value_replies``.
    """
    parsed_df = replies.deduplicate_and_parse(
        replies.filter_value_replies(_read_landed_replies(spark, data_dir))
    )
    output_folder = resolve_output_folder(spark, out, "observations")
    observations_df = replies.explode_observations(parsed_df)
    written_df, _ = run_concurrently(
        spark,
        lambda: Table(output_folder / "observations", ["kpi_year"]).replace(
            observations_df
        ),
        lambda: Table(output_folder / "rejected_value_replies").replace(
            replies.get_rejected_replies(parsed_df)
        ),
    )
    return written_df


def scan_rejects(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Return each failed or malformed response with the reason and whether a retry succeeded.

    The full responses, including their bodies, are written to the ``quarantine`` table.
    """
    parsed_df = replies.deduplicate_and_parse(
        _read_landed_replies(spark, data_dir), fields=()
    )
    quarantined_df = get_output_table(spark, out, "quarantine").replace(
        replies.get_rejected_replies(parsed_df)
    )
    return replies.add_recovered_flag(
        quarantined_df.drop("fetched_at", "body"), parsed_df
    )


def merge_fetched_cells(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Upsert a new pull into the stored cells to pick up late-arriving and revised reports.

    Writes the result to the ``cells`` table.
    """
    inputs = Inputs(spark, data_dir).checked(VALUES, REPLIES)
    merged_df = cells.upsert_cells(
        inputs.read(VALUES), replies.extract_saved_values(inputs.read(REPLIES))
    )
    return get_output_table(spark, out, "cells", ["kpi_year"]).replace(merged_df)


def read_run_logs(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Parse the legacy run logs, in all their CSV layouts, into the ``log_records`` table.

    Skipped files and malformed lines are listed in ``log_problems``.
    """
    log_files_df = Inputs(spark, data_dir).checked(LOG_FILES).read(LOG_FILES)
    output_folder = resolve_output_folder(spark, out, "run_logs")
    written_df, _ = run_concurrently(
        spark,
        lambda: Table(output_folder / "log_records", ["kpi_year"]).replace(
            run_logs.parse_records(log_files_df)
        ),
        lambda: Table(output_folder / "log_problems").replace(
            run_logs.find_parse_errors(log_files_df)
        ),
    )
    return written_df


def _read_landed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).checked(REPLIES).read(REPLIES)
