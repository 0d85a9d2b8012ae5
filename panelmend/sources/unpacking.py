"""Unpack the raw API replies of one pull into the four input tables that all other jobs read."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from panelmend.folders import Location
from panelmend.functions.figures import truncate_value
from panelmend.session import materialize, run_concurrently
from panelmend.sinks.table import Table
from panelmend.sources import replies
from panelmend.sources.tables import (
    CATALOG,
    TABLE_SCHEMAS,
    PUBLISHED,
    REGISTRY,
    VALUES,
    Edition,
    Inputs,
)

PULLED_TABLES = (CATALOG, REGISTRY, VALUES, PUBLISHED)


def unpack(
    replies_df: DataFrame, edition: Edition, target: Inputs, quarantine: Table
) -> None:
    """Write the ``PULLED_TABLES`` and send invalid replies to ``quarantine`` with a reason.

    Each value reply is parsed once. A folder holds a single edition of a pull: rerunning that
    edition resumes an interrupted write or is a no-op, and any other raises ``FileExistsError``.
    """
    marker = Location(target.spark, target.folder) / "_unpacked_from"
    locations = [target.location(table) for table in PULLED_TABLES]
    if not marker.exists() and not any(location.exists() for location in locations):
        marker.write_text(edition.checksum)
    if not marker.exists() or marker.read_text() != edition.checksum:
        raise FileExistsError(f"{target.folder} already holds other input tables")
    if all(location.is_written() for location in locations):
        return
    parsed_df = replies.deduplicate_and_parse(replies_df)
    quarantine.replace(replies.get_rejected_replies(parsed_df))
    writes = [
        partial(
            location.write_rows,
            df.select(*TABLE_SCHEMAS[table]).write.format("parquet"),
        )
        for table, location, df in zip(
            PULLED_TABLES, locations, _build_input_tables(replies_df, parsed_df)
        )
    ]
    run_concurrently(target.spark, *writes)


def _build_input_tables(replies_df: DataFrame, parsed_df: DataFrame) -> list[DataFrame]:
    # Materialize so that a retried task sees the same range partitions and assigns the same seq.
    sorted_df = materialize(replies.filter_value_replies(parsed_df).orderBy("reply_id"))

    def explode_with_seq(endpoint: str) -> DataFrame:
        df = replies.explode_observations(
            sorted_df.where(col("endpoint") == endpoint), "fetched_at"
        )
        df = df.dropna(subset=["kpi_code", "kpi_year"])
        return df.withColumn("seq", monotonically_increasing_id())

    published_columns = {
        "value": truncate_value(col("number")),
        "source": lit(None).cast("string"),
    }
    return [
        replies.extract_catalog(replies_df).withColumn(
            "details", struct("section", "unit", "parent_code")
        ),
        replies.registry(replies_df),
        explode_with_seq(replies.VALUES_ENDPOINT).withColumnRenamed(
            "fetched_at", "saved_at"
        ),
        explode_with_seq(replies.PUBLISHED_ENDPOINT).withColumns(published_columns),
    ]
