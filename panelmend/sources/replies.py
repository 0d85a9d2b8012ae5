"""Parse the raw JSON replies landed from the web service.

A reply is *valid* if its status is 200 and its whole body is a JSON array of objects. Invalid
replies yield no data, not even the complete elements of a truncated body.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    expr,
    from_json,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from panelmend.functions.codes import CELL_KEY
from panelmend.functions.figures import sum_or_zero
from panelmend.functions.frames import with_computed_columns
from panelmend.functions.parsing import moment_of, number_of
from panelmend.operators.attempts import is_accepted
from panelmend.operators.skew import HotKeys, broadcast_if_small
from panelmend.session import materialize

# Endpoint names as they appear in the landed replies.
CATALOG_ENDPOINT = "indicator"
ENTITIES_ENDPOINT = "entities"
VALUES_ENDPOINT = "KpiValue"
PUBLISHED_ENDPOINT = "KpiImputedValue"

# The columns that identify the request a reply belongs to.
REQUEST_KEY = ["endpoint", "kpi_code", "kpi_year", "page_id"]

# The element fields of each endpoint. All are read as strings, which can hold any JSON value, so
# a reply's validity never depends on which fields are selected.
_CATALOG_FIELDS = ("KPI_Code", "KPI_Note", "KPI_Name", "details")
_ENTITY_FIELDS = ("KPI_DON_code", "NSO_DON_name", "NSO_ZON_name", "iso_3")
_VALUE_FIELDS = ("doncode", "value")
_DETAILS_SCHEMA = "section string, unit string, parent_code string"

# Matches a value sent as a JSON number with a fraction or an exponent.
_FRACTIONAL_VALUE_PATTERN = (
    r'("value"\s*:\s*)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+)'
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_replies(
    replies_df: DataFrame, fields: Sequence[str] = _VALUE_FIELDS
) -> DataFrame:
    """Add ``elements``: the parsed objects with the given ``fields``, or null for an invalid reply.

    Spark's parser stops after the first JSON value and accepts a single object as an array. To
    detect both cases, the body is wrapped in an envelope with a trailing checksum (``seal``), which
    the parser only reaches if the body ends cleanly.
    """
    element_schema = ", ".join(f"{field}: string" for field in fields)
    # Quote fractional values to preserve their exact text; the parser would convert them to double.
    body = (
        regexp_replace("body", _FRACTIONAL_VALUE_PATTERN, '$1"$2"')
        if "value" in fields
        else "body"
    )
    checksum = xxhash64("body").cast("string")
    envelope = concat(lit('{"arrays":['), body, lit('],"seal":'), checksum, lit("}"))
    parsed = from_json(
        when(is_accepted(), envelope),
        f"arrays array<array<struct<{element_schema}>>>, seal bigint, damage string",
        _STRICT_JSON_OPTIONS,
    )
    elements = expr(
        """IF(damage IS NULL AND seal = xxhash64(body) AND array_size(arrays) = 1
              AND NOT exists(get(arrays, 0), element -> element IS NULL), get(arrays, 0), NULL)"""
    )
    flattened_df = with_computed_columns(replies_df, {"parsed": parsed}).select(
        "*", "parsed.*"
    )
    return flattened_df.select(*replies_df.columns, elements.alias("elements"))


def deduplicate_replies(replies_df: DataFrame) -> DataFrame:
    """Deduplicate replies by ``reply_id``, shuffling only the bodies of duplicated replies."""
    duplicate_ids_df = (
        replies_df.groupBy("reply_id").count().where("count > 1").drop("count")
    )
    duplicate_ids_df = broadcast_if_small(
        materialize(duplicate_ids_df), max_rows=1_000_000
    )
    deduplicated_df = replies_df.join(
        duplicate_ids_df, "reply_id", "semi"
    ).dropDuplicates(["reply_id"])
    return replies_df.join(duplicate_ids_df, "reply_id", "anti").unionByName(
        deduplicated_df
    )


def deduplicate_and_parse(
    replies_df: DataFrame, fields: Sequence[str] = _VALUE_FIELDS
) -> DataFrame:
    """Deduplicate, parse and materialize replies for reuse; only invalid ones keep their body."""
    parallelism = replies_df.sparkSession.sparkContext.defaultParallelism
    deduplicated_df = deduplicate_replies(replies_df)
    # Bodies expand to many times their size, so even a few small files are worth repartitioning.
    needs_repartition = replies_df.rdd.getNumPartitions() < parallelism
    parsed_df = parse_replies(
        (
            deduplicated_df.repartition(parallelism, "reply_id")
            if needs_repartition
            else deduplicated_df
        ),
        fields,
    )
    return materialize(
        parsed_df.withColumn("body", expr("IF(elements IS NULL, body, NULL)"))
    )


def validate_replies(replies_df: DataFrame) -> DataFrame:
    """Run ``parse_replies`` with no fields, which suffices to check validity and count elements."""
    return parse_replies(replies_df, fields=())


def extract_catalog(replies_df: DataFrame) -> DataFrame:
    """Extract indicators from the latest valid catalog reply, keeping the first entry per code."""
    valid_df = _parse_valid_replies(replies_df, CATALOG_ENDPOINT, _CATALOG_FIELDS)
    entries_df = (
        valid_df.agg(max_by("elements", "reply_id").alias("elements"))
        .selectExpr("posexplode(elements) AS (position, entry)")
        .where("entry.KPI_Code IS NOT NULL")
        .groupBy(col("entry.KPI_Code").alias("kpi_code"))
        .agg(min_by("entry", "position").alias("entry"))
    )
    return entries_df.withColumn(
        "details", from_json("entry.details", _DETAILS_SCHEMA)
    ).selectExpr(
        "kpi_code",
        "entry.KPI_Note AS kpi_note",
        "entry.KPI_Name AS kpi_name",
        "details.*",
    )


def registry(replies_df: DataFrame) -> DataFrame:
    """Extract entities from all valid pages, keeping each code's first entry in its latest reply."""
    return (
        _parse_valid_replies(replies_df, ENTITIES_ENDPOINT, _ENTITY_FIELDS)
        .selectExpr("reply_id", "posexplode(elements) AS (position, entry)")
        .where("entry.KPI_DON_code IS NOT NULL")
        .groupBy("entry.KPI_DON_code")
        .agg(expr("max_by(entry, struct(reply_id, -position)) AS entry"))
        .selectExpr(*[f"entry.{field} AS {field.lower()}" for field in _ENTITY_FIELDS])
    )


def filter_value_replies(replies_df: DataFrame) -> DataFrame:
    """Keep the replies from the saved-value and published-value endpoints."""
    return replies_df.where(col("endpoint").isin(VALUES_ENDPOINT, PUBLISHED_ENDPOINT))


def explode_observations(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode value replies to one row per element, with request columns and ``extra_columns``."""
    return (
        filter_value_replies(parsed_df)
        .selectExpr("*", "posexplode(elements) AS (position, entry)")
        .selectExpr(
            "reply_id",
            "position",
            "endpoint",
            "kpi_code",
            "kpi_year",
            *extra_columns,
            "entry.*",
        )
        .withColumns({"number": number_of("value"), "moment": moment_of("value")})
    )


def extract_saved_values(replies_df: DataFrame) -> DataFrame:
    """Extract the fetched values as saved-value rows, using reply ID and position as ``seq``."""
    # No deduplication needed: duplicate replies share a seq, so cannot change which value is first.
    return (
        explode_observations(
            parse_replies(replies_df.where(col("endpoint") == VALUES_ENDPOINT))
        )
        .dropna(subset=CELL_KEY)
        .select(struct("reply_id", "position").alias("seq"), *CELL_KEY, "value")
    )


def get_rejected_replies(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid replies, each with its body and a rejection ``reason``."""
    reason = (
        when(isnull("status"), "no_reply")
        .when(~is_accepted(), "http_error")
        .otherwise("bad_body")
    )
    return (
        parsed_df.where("elements IS NULL")
        .drop("elements")
        .withColumn("reason", reason)
    )


def to_reply_metadata(parsed_df: DataFrame) -> DataFrame:
    """Select reply metadata without bodies; ``elements`` becomes a count, null if invalid."""
    element_count = array_size("elements").alias("elements")
    return parsed_df.select("reply_id", *REQUEST_KEY, "fetched_at", element_count)


def count_replies(metadata_df: DataFrame) -> DataFrame:
    """Count valid replies, invalid replies and elements per endpoint, code and year."""
    return metadata_df.groupBy("endpoint", "kpi_code", "kpi_year").agg(
        count("elements").alias("good_replies"),
        expr("count_if(elements IS NULL) AS bad_replies"),
        sum_or_zero("elements").alias("elements"),
        expr("max(fetched_at) FILTER (WHERE elements IS NOT NULL) AS last_fetched_at"),
    )


def add_recovered_flag(rejected_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Add ``recovered``: whether a later reply to the same request was valid."""
    # Request key fields can be null; wrapping them in a struct makes the join null-safe.
    join_key = struct(*REQUEST_KEY).alias("request")
    failed_df = rejected_df.select("*", join_key)
    latest_valid_df = (
        parsed_df.where("elements IS NOT NULL")
        .groupBy(*REQUEST_KEY)
        .agg(F.max("reply_id").alias("last_good"))
        .select(join_key, "last_good")
    )
    return (
        HotKeys.find(failed_df, ["request"])
        .join(failed_df, latest_valid_df, "left", spread_by="reply_id")
        .select(
            *rejected_df.columns,
            expr("coalesce(last_good > reply_id, false) AS recovered"),
        )
    )


def _parse_valid_replies(
    replies_df: DataFrame, endpoint: str, fields: Sequence[str]
) -> DataFrame:
    return parse_replies(replies_df.where(col("endpoint") == endpoint), fields).where(
        "elements IS NOT NULL"
    )
