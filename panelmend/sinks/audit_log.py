"""CSV audit logs of the records sent to the public table."""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, left, lit

from panelmend.folders import Location
from panelmend.functions.codes import CELL_KEY
from panelmend.functions.times import format_utc_timestamp
from panelmend.operators.attempts import is_accepted
from panelmend.operators.skew import HotKeys
from panelmend.session import materialize
from panelmend.sinks.table import Table

# Log kinds: all attempts, or accepted attempts only.
ATTEMPTED = "attempted"
ACCEPTED = "accepted"

# Standard CSV that preserves whitespace, quotes and line breaks, and writes null as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An empty field always reads as null. Overriding nullValue lets "" read as an empty string.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0", "mode": "FAILFAST"}

_COLUMNS = ["log_kind", "attempt_id", "run_id", "run_stamp", *CELL_KEY, "value"]
_INDEX_COLUMNS = ["attempt_id", "run_id", "posted_at"]


def belongs_in_log(log_kind: Column) -> Column:
    """Return whether an attempt belongs in the ``log_kind`` log, based on its ``status``."""
    return (log_kind == ATTEMPTED) | is_accepted()


@dataclass(frozen=True)
class AuditArchive:
    """Stores the attempted and accepted logs for any number of runs.

    The archive is partitioned by the first ``stamp_digits`` characters of the run timestamp, log
    kind and reporting year, and files are sorted by run timestamp. The default monthly partitioning
    keeps many small runs from producing many small files; 15 gives each run its own partition. A
    narrow Parquet index tracks logged attempts, so appends can deduplicate without reading the logs.
    """

    location: Location
    stamp_digits: int = 6

    def add(self, attempts: DataFrame) -> None:
        """Append the attempts that are not yet logged. The result is independent of arrival order.

        A late-arriving attempt can change its run's timestamp. Existing logs are read only in that
        case, and only for the affected period.
        """
        table = self._table()
        index = Table(self.location / "_index")
        batch_id = uuid.uuid4().hex
        new_attempts = attempts.select(
            *_INDEX_COLUMNS, *CELL_KEY, "value", "status"
        ).distinct()
        if not table.exists():
            index.replace(attempts.select(_INDEX_COLUMNS), batch_id)
            table.replace(
                self._arranged(
                    _to_log_rows(new_attempts), _get_run_stamps(attempts), attempts
                ),
                batch_id,
            )
            return
        if index.last_batch() != table.last_batch():
            # A previous add was interrupted between the index and log writes; roll back the index.
            index.replace(index.before_last_write(), table.last_batch())
        logged_attempts = index.read()
        new_attempts = materialize(
            new_attempts.join(logged_attempts, "attempt_id", "anti")
        )
        existing_stamps = _get_run_stamps(logged_attempts).withColumnRenamed(
            "run_stamp", "given"
        )
        run_stamps = _get_run_stamps(new_attempts).join(
            existing_stamps, "run_id", "full"
        )
        run_stamps = materialize(
            run_stamps.withColumn("run_stamp", least("run_stamp", "given"))
        )
        stale_periods_df = (
            run_stamps.where("run_stamp != given")
            .select(self._period("given"))
            .distinct()
        )
        stale_periods = [period for (period,) in stale_periods_df.collect()]
        rows_to_rewrite = self._lines().where(col("run_period").isin(stale_periods))
        log_rows = _to_log_rows(new_attempts).unionByName(
            rows_to_rewrite.drop("run_stamp", "run_period")
        )
        index.append(new_attempts.select(_INDEX_COLUMNS), batch_id)
        table.replace_parts(
            self._arranged(log_rows, run_stamps, log_rows), stale_periods, batch_id
        )

    def read(self) -> DataFrame:
        """Read all rows of both logs."""
        return self._lines().select(_COLUMNS)

    def read_run(self, year: int, run_stamp: str) -> DataFrame:
        """Read the log rows of one run, using partition pruning."""
        return (
            self._lines()
            .where(col("kpi_year") == year)
            .where(col("run_period") == run_stamp[: self.stamp_digits])
            .where(col("run_stamp") == run_stamp)
            .select(_COLUMNS)
        )

    def _arranged(
        self, log_rows: DataFrame, run_stamps: DataFrame, hot_key_source: DataFrame
    ) -> DataFrame:
        sort_columns = [*self._table().partition_by, "run_stamp", "attempt_id"]
        return (
            HotKeys.find(hot_key_source, ["run_id"])
            .join(log_rows, run_stamps, "inner", spread_by="attempt_id")
            .select(*_COLUMNS, self._period("run_stamp").alias("run_period"))
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )

    def _period(self, stamp_col: str) -> Column:
        return left(stamp_col, lit(self.stamp_digits))

    def _lines(self) -> DataFrame:
        return replace(self._table(), options=CSV_READ_OPTIONS).read()

    def _table(self) -> Table:
        partition_columns = ["run_period", "log_kind", "kpi_year"]
        return Table(
            self.location, partition_columns, file_format="csv", options=CSV_OPTIONS
        )


def _get_run_stamps(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("run_id").agg(
        format_utc_timestamp(F.min("posted_at")).alias("run_stamp")
    )


def _to_log_rows(attempts: DataFrame) -> DataFrame:
    attempts_by_kind = attempts.withColumn(
        "log_kind", explode(lit([ATTEMPTED, ACCEPTED]))
    )
    return attempts_by_kind.where(belongs_in_log(col("log_kind"))).drop(
        "posted_at", "status"
    )
