"""Ingest data from the web service: build requests, send the pending ones, land the replies."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from panelmend.folders import Location
from panelmend.functions.codes import PUBLISHED_SUFFIX
from panelmend.functions.frames import typed_literal, single_row_df
from panelmend.operators.indicators import Indicators
from panelmend.policy import DEFAULT_POLICY, Policy
from panelmend.service.calls import Service, read_journal_responses, build_query_string
from panelmend.session import materialize
from panelmend.sources import replies
from panelmend.sources.replies import (
    CATALOG_ENDPOINT,
    ENTITIES_ENDPOINT,
    PUBLISHED_ENDPOINT,
    REQUEST_KEY,
    VALUES_ENDPOINT,
)
from panelmend.sources.tables import TABLE_SCHEMAS, REPLIES, Inputs, get_schema_ddl

# The registry's URL path differs from the endpoint name that its replies are stored under.
_ENTITIES_PATH = "entities/ns/"


def build_single_page(spark: SparkSession) -> DataFrame:
    """Return a single null ``page_id``, for a service that does not paginate."""
    return single_row_df(spark).selectExpr("CAST(NULL AS bigint) AS page_id")


def get_known_pages(replies_df: DataFrame) -> DataFrame:
    """Return the distinct non-null page IDs of the landed replies."""
    return replies_df.select("page_id").dropna().distinct()


def build_value_requests(
    pages_df: DataFrame, endpoint: str, codes: Sequence[str], years: Iterable[int]
) -> DataFrame:
    """Build one request per page, code and year."""
    return (
        pages_df.select(
            "page_id",
            explode(typed_literal(list(codes), "array<string>")).alias("kpi_code"),
        )
        .withColumn("kpi_year", explode(typed_literal(list(years), "array<int>")))
        .withColumn("endpoint", lit(endpoint))
        .select(REQUEST_KEY)
    )


def build_listing_requests(pages_df: DataFrame, endpoint: str) -> DataFrame:
    """Build one request per page for the catalog or the registry, which take no code or year."""
    return build_value_requests(pages_df, endpoint, [None], [None])


def build_release_requests(
    pages_df: DataFrame, indicators: Indicators, year: int, policy: Policy
) -> DataFrame:
    """Build requests for the saved values used to impute ``year`` and for the published values."""
    saved_requests_df = build_value_requests(
        pages_df, VALUES_ENDPOINT, indicators.classified, policy.window(year)
    )
    published_codes = [code + PUBLISHED_SUFFIX for code in indicators.measures]
    return saved_requests_df.union(
        build_value_requests(
            pages_df, PUBLISHED_ENDPOINT, published_codes, [year - 1, year]
        )
    )


def find_pending_requests(requests_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return the requests with no valid reply, with their ``tries`` count and ``last_status``."""
    # Request key fields can be null; wrapping them in a struct makes the join null-safe.
    join_key = struct(*REQUEST_KEY).alias("key")
    reply_stats_df = (
        replies.validate_replies(replies_df)
        .groupBy(join_key)
        .agg(
            count_distinct("reply_id").alias("tries"),
            max_by("status", "reply_id").alias("last_status"),
            bool_or(isnotnull("elements")).alias("answered"),
        )
    )
    return (
        requests_df.select("*", join_key)
        .join(reply_stats_df, "key", "left")
        .where("answered IS NOT TRUE")
        .fillna({"tries": 0})
        .drop("key", "answered")
    )


def fetch(requests_df: DataFrame, service: Service, folder: str) -> DataFrame:
    """Send the requests that have no valid reply in ``folder`` yet, and return all its replies.

    Every response is stored, including errors and those from an interrupted call, so calling this
    again resumes the pull. Each folder holds one pull: use a new folder for a later refresh.
    """
    landing_zone = Inputs(requests_df.sparkSession, folder)
    table = landing_zone.location(REPLIES)
    journals = Location(landing_zone.spark, folder) / "journals"
    if table.exists() and not table.is_folder():
        raise FileExistsError(f"{table.path} is a single file; pull into a new folder")
    call_count = len(journals.names())
    if call_count:
        _write_journal_replies(landing_zone, journals, call_count - 1)
        requests_df = find_pending_requests(
            requests_df, landing_zone.read(REPLIES)
        ).select(requests_df.columns)
    (journals / str(call_count) / "_started").write_text("")
    service.call(
        materialize(_add_path_and_query(requests_df)), "GET", journals / str(call_count)
    )
    _write_journal_replies(landing_zone, journals, call_count)
    return landing_zone.read(REPLIES)


def fetch_release_inputs(
    pages_df: DataFrame,
    service: Service,
    folder: str,
    year: int,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Fetch the inputs for the ``year`` release: the catalog and registry, then the values."""
    catalog_request_df = build_listing_requests(
        build_single_page(pages_df.sparkSession), CATALOG_ENDPOINT
    )
    listings_df = fetch(
        catalog_request_df.unionByName(
            build_listing_requests(pages_df, ENTITIES_ENDPOINT)
        ),
        service,
        folder,
    )
    indicators = Indicators.load(replies.extract_catalog(listings_df), policy)
    return fetch(
        build_release_requests(pages_df, indicators, year, policy), service, folder
    )


def _write_journal_replies(
    landing_zone: Inputs, journals: Location, call_index: int
) -> None:
    """Write one call's journal to the replies table, with IDs above those of earlier calls."""
    folder = landing_zone.location(REPLIES) / f"call={call_index}"
    if not folder.is_written():
        last_id = (
            landing_zone.read(REPLIES).agg(F.max("reply_id")).first()[0]
            if call_index
            else None
        )
        reply_id = monotonically_increasing_id() + ((last_id or 0) + 1)
        responses_df = read_journal_responses(
            journals / str(call_index), get_schema_ddl(REPLIES, REQUEST_KEY)
        ).withColumns({"reply_id": reply_id, "fetched_at": col("sent_at")})
        folder.write_rows(
            responses_df.select(*TABLE_SCHEMAS[REPLIES]).write.format("parquet")
        )


def _add_path_and_query(requests_df: DataFrame) -> DataFrame:
    endpoint = col("endpoint")
    query = build_query_string(
        kpicode=col("kpi_code"),
        year=col("kpi_year"),
        page=col("page_id"),
        showunpublished=when(isnotnull("kpi_code"), "true"),
    )
    path = when(endpoint == ENTITIES_ENDPOINT, _ENTITIES_PATH).otherwise(endpoint)
    return requests_df.withColumns({"path": path, "query": query})
