"""Send one request per DataFrame row."""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit, url_encode

from panelmend import task_files
from panelmend.folders import Location
from panelmend.service import sender, transport

# Pickle these modules by value so that executors do not need this package installed.
for _module in (sender, task_files, transport):
    cloudpickle.register_pickle_by_value(_module)

# The service's rate limit for publishing.
SECONDS_PER_REQUEST = 0.5


@dataclass(frozen=True)
class Service(sender.Sender):
    """A ``Sender`` for a DataFrame of requests. Defaults to the publishing rate limit."""

    seconds_per_request: float = SECONDS_PER_REQUEST

    @classmethod
    def rehearsal(cls, seconds_per_request: float = 0) -> "Service":
        """Create an offline dry-run service that replays each request's ``recorded`` response."""
        if seconds_per_request:
            return cls(transport.replay, seconds_per_request)
        return cls(transport.replay, seconds_per_request=0, connections=None)

    def call(self, requests: DataFrame, method: str, journal: Location) -> None:
        """Send each row's ``path`` and ``query``, logging all attempts to a new ``journal`` folder."""
        if self.connections:
            requests = requests.repartition(self.connections, "path", "query")
        sorted_requests = requests.sortWithinPartitions("path", "query").withColumn(
            "method", lit(method)
        )
        send_partition = partial(sender.Sender(**vars(self)).send_all, journal.uri())
        sorted_requests.mapInArrow(send_partition, "nothing int").write.format(
            "noop"
        ).mode("append").save()


def read_journal_responses(journal: Location, request_schema: str) -> DataFrame:
    """Read every attempt logged so far.

    Returns the ``request_schema`` columns plus ``status``, ``body``, ``sent_at`` and ``settled``.
    """
    schema = (
        f"{request_schema}, status int, body string, sent_at timestamp, settled boolean"
    )
    reader = journal.spark.read.schema(schema).option("recursiveFileLookup", True)
    # Drop lines truncated by a failed task; they lack the last field, ``settled``.
    return reader.json([journal.path] if journal.exists() else []).where(
        "settled IS NOT NULL"
    )


def build_query_string(**params: Column) -> Column:
    """Form-encode ``params`` as ``name=value`` pairs, omitting null values."""
    pairs = [
        concat(lit(f"{name}="), url_encode(value.cast("string")))
        for name, value in params.items()
    ]
    return concat_ws("&", *pairs)
