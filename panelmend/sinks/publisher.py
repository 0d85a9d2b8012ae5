"""Publish a change set to a target, with support for resuming after an interruption.

A target is a folder, and optionally the web service that it mirrors::

    environment                    staging or production; a folder is bound to one environment
    published/                     a copy of the public table, with every accepted cell upserted
    snapshots/N.json               the public table editions that the copy was built from
    absorbed/N/                    IDs of other publishers' attempts merged into each snapshot
    post_attempts.parquet/         the response to every attempt, for downstream jobs
    logs/imputed_values_RUN.csv/   the audit log of a run; RUN is its year and UTC start time
    runs/RUN/changes/              the run's change set, persisted before anything is sent
    runs/RUN/estimate.json         the cell count and the estimated time to send them
    runs/RUN/journal/              each response, written by the sending task on receipt
    runs/RUN/failures.csv/         the rejected cells, with status and message
    runs/RUN/summary.json          counts; written last, so it is also the completion marker

Cells carry absolute values, so resending one that was in flight when a run stopped is idempotent.
"""

import json
import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    unix_micros,
    xxhash64,
)

from panelmend.folders import Location
from panelmend.functions.codes import CELL_KEY
from panelmend.operators.attempts import is_accepted, get_latest_attempts
from panelmend.operators.published import attempts_to_published_rows
from panelmend.service.calls import (
    SECONDS_PER_REQUEST,
    Service,
    read_journal_responses,
    build_query_string,
)
from panelmend.session import materialize, run_concurrently
from panelmend.sinks.audit_log import ACCEPTED, ATTEMPTED, CSV_OPTIONS, belongs_in_log
from panelmend.sinks.table import Table, resolve_output_folder
from panelmend.sources.tables import (
    ATTEMPTS,
    TABLE_SCHEMAS,
    Edition,
    Inputs,
    get_schema_ddl,
)

STAGING = "staging"
PRODUCTION = "production"

# Placeholder used when no analyst is specified. Production targets reject it.
UNNAMED_ANALYST = "data+release@example.invalid"

# The publish endpoint, which accepts one cell per request.
_PUBLISH_PATH = "ImputedKPI"

# The columns sent for each cell.
_POST_COLUMNS = [*CELL_KEY, "value", "source", "analyst"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """The destination of a release. Defaults to a temporary staging folder in the scratch space.

    Without a ``service``, cells are written only to the folder and are always accepted.
    """

    folder: str | None = None
    environment: str = STAGING
    service: Service | None = None
    log_kind: str = ACCEPTED

    def __post_init__(self) -> None:
        if self.environment not in (STAGING, PRODUCTION):
            raise ValueError(f"the environment must be {STAGING} or {PRODUCTION}")
        if self.environment == PRODUCTION and not self.folder:
            raise ValueError("a production target needs a folder that lasts")
        if self.log_kind not in (ACCEPTED, ATTEMPTED):
            raise ValueError(f"the kind of log must be {ACCEPTED} or {ATTEMPTED}")


def build_publish_query(analyst: str) -> Column:
    """Build the query string that publishes a cell. Credentials are added by the transport."""
    return build_query_string(
        kpicode=col("kpi_code"),
        year=col("kpi_year"),
        don_code=col("doncode"),
        value=coalesce(col("value").cast("string"), lit("")),
        source=col("source"),
        user=lit(analyst),
    )


@dataclass(frozen=True)
class Publisher:
    """Publishes to a target on behalf of an analyst."""

    target: Target
    analyst: str
    folder: Location

    @classmethod
    def open(
        cls, spark: SparkSession, target: Target, analyst: str = UNNAMED_ANALYST
    ) -> "Publisher":
        """Validate the folder's environment and finalize any run interrupted while sending."""
        if target.environment == PRODUCTION and analyst in ("", UNNAMED_ANALYST):
            raise ValueError("a release to production must name its analyst")
        publisher = cls(
            target,
            analyst,
            resolve_output_folder(spark, target.folder, target.environment),
        )
        marker = publisher.folder / "environment"
        if not marker.exists():
            marker.write_text(target.environment)
        elif marker.read_text() != target.environment:
            raise ValueError(f"{publisher.folder.path} belongs to {marker.read_text()}")
        for run in publisher.runs():
            if not run.is_settled() and run.has_started():
                log.warning("settling the interrupted run %s", run.name)
                run.settle()
        return publisher

    @property
    def copy(self) -> Table:
        """The target's copy of the public table."""
        return Table(self.folder / "published", ["kpi_year"], key=CELL_KEY)

    def published(
        self, snapshot_df: DataFrame, edition: Edition | None = None
    ) -> DataFrame:
        """Return the currently published rows, given a snapshot of the public table.

        The copy is rebuilt from ``snapshot_df`` on first use and whenever a newer edition arrives.
        Posts that this target accepted after the snapshot landed override the snapshot's rows.
        """
        edition = edition or Edition.of(snapshot_df)
        edition_files = self._bases()
        if edition_files:
            base_edition = Edition(**json.loads(edition_files[-1].read_text()))
            if (
                edition.checksum == base_edition.checksum
                or edition.landed_micros < base_edition.landed_micros
            ):
                return self.copy.read()
        target_inputs = Inputs(self.folder.spark, self.folder.path)
        if target_inputs.location(ATTEMPTS).exists():
            newer_attempts_df = target_inputs.read(ATTEMPTS).where(
                unix_micros("posted_at") > edition.landed_micros
            )
            posted_df = attempts_to_published_rows(newer_attempts_df)
            snapshot_df = posted_df.unionByName(
                snapshot_df.join(posted_df, CELL_KEY, "anti")
            )
        published_df = self.copy.replace(snapshot_df)
        self._base(len(edition_files)).write_text(json.dumps(asdict(edition)))
        return published_df

    def absorb(self, attempts_df: DataFrame) -> DataFrame:
        """Upsert other publishers' accepted attempts, once each, and return the updated copy."""
        merged_ids_table = Table(self.folder / "absorbed" / str(len(self._bases()) - 1))
        new_attempts_df = attempts_df.where(is_accepted()).drop("analyst", "message")
        if merged_ids_table.exists():
            new_attempts_df = materialize(
                new_attempts_df.join(merged_ids_table.read(), "attempt_id", "anti")
            )
        if not new_attempts_df.isEmpty():
            self.copy.upsert(attempts_to_published_rows(new_attempts_df))
            merged_ids_table.append(new_attempts_df.select("attempt_id"))
        return self.copy.read()

    def runs(self) -> list["Run"]:
        """List all runs, ordered by year and then by start time."""
        return [Run(self, name) for name in (self.folder / "runs").names()]

    def start_run(self, year: int | str) -> "Run":
        """Create a run named by ``year`` (or a label, for multi-year runs) and the current time."""
        return Run(self, f"{year}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}")

    def held_run(self, year: int | str, name: str) -> "Run":
        """Return the run ``name``, which must be the latest for ``year`` and not yet started."""
        run = Run(self, name)
        year_runs = [
            candidate
            for candidate in self.runs()
            if candidate.name.startswith(f"{year}_")
        ]
        if year_runs[-1:] != [run] or run.has_started():
            raise ValueError(
                f"{name} is not a run of {year} that is waiting for approval"
            )
        return run

    def _base(self, index: int) -> Location:
        return self.folder / "snapshots" / f"{index}.json"

    def _bases(self) -> list[Location]:
        count = sum(
            name.endswith(".json") for name in (self.folder / "snapshots").names()
        )
        return [self._base(index) for index in range(count)]


@dataclass(frozen=True)
class Run:
    """A single publishing run, which persists a change set, sends it and records the results."""

    publisher: Publisher
    name: str

    @property
    def folder(self) -> Location:
        """The folder that holds this run's files."""
        return self.publisher.folder / "runs" / self.name

    def is_settled(self) -> bool:
        """Return whether the run has been finalized."""
        return (self.folder / "summary.json").exists()

    def has_started(self) -> bool:
        """Return whether the run has started sending."""
        return (self.folder / "sending.json").exists()

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the run folder as ``name`` and read it back."""
        folder = self.folder / name
        folder.write_rows(df.write.format("parquet"))
        return folder.spark.read.schema(df.schema).parquet(folder.path)

    def kept(self, name: str) -> DataFrame:
        """Read the dataset that this run saved as ``name``."""
        if not (self.folder / name).is_written():
            raise FileNotFoundError(
                f"run {self.name} was stopped before it had stored its {name}"
            )
        return self.folder.spark.read.parquet((self.folder / name).path)

    def announce(self, cells_df: DataFrame) -> None:
        """Log and save the cell count and the estimated time to send the cells."""
        service = self.publisher.target.service
        count = cells_df.count()
        seconds_per_request = (
            service.seconds_per_request if service else SECONDS_PER_REQUEST
        )
        estimate = {"cells": count, "minutes": count * seconds_per_request / 60}
        log.info(
            "sending %(cells)d cells will take about %(minutes).1f minutes", estimate
        )
        (self.folder / "estimate.json").write_text(json.dumps(estimate))

    def release(self, changes_df: DataFrame, hold: bool = False) -> DataFrame:
        """Persist the changes, log an estimate, send them unless on ``hold``, and return them."""
        changes_df = self.keep("changes", changes_df)
        self.announce(changes_df)
        if hold:
            log.info("run %s is waiting for approval", self.name)
        else:
            self.send(changes_df)
        return changes_df

    def approve(self) -> DataFrame:
        """Send the changes that are pending approval and return them."""
        changes_df = self.kept("changes")
        self.send(changes_df)
        return changes_df

    def send(self, cells_df: DataFrame) -> None:
        """Send the persisted cells, record each outcome, and finalize the run."""
        service = self.publisher.target.service
        analyst = self.publisher.analyst
        (self.folder / "sending.json").write_text(json.dumps({"analyst": analyst}))
        posts_df = cells_df.withColumn("analyst", lit(analyst))
        if service:
            url_columns = {
                "path": lit(_PUBLISH_PATH),
                "query": build_publish_query(analyst),
            }
            service.call(
                posts_df.withColumns(url_columns), "POST", self.folder / "journal"
            )
        else:
            self._record(
                posts_df.selectExpr(
                    "*", "200 AS status", "'OK' AS body", "now() AS sent_at"
                )
            )
        self.settle()

    def attempts(self) -> DataFrame:
        """Read all post attempts of this run."""
        folder = self._attempt_folder()
        return folder.spark.read.schema(get_schema_ddl(ATTEMPTS)).parquet(folder.path)

    def outcomes(self) -> DataFrame:
        """Return each sent cell with the ``status`` and ``message`` of its latest attempt."""
        if not (self.folder / "journal").exists():
            return self.attempts()
        return get_latest_attempts(
            self.attempts(), "value", "source", "analyst", "status", "message"
        )

    def settle(self) -> None:
        """Finalize the run: update the attempts, published copy, audit log and failure report.

        Completed steps are skipped, so this is safe to retry after any interruption.
        """
        if not self._attempt_folder().is_written():
            self._record(
                read_journal_responses(
                    self.folder / "journal", get_schema_ddl(ATTEMPTS, _POST_COLUMNS)
                )
            )
        target = self.publisher.target
        published_table = self.publisher.copy
        outcomes_df = self.outcomes()
        log_folder = self.publisher.folder / "logs" / f"imputed_values_{self.name}.csv"
        audit_df = outcomes_df.where(belongs_in_log(lit(target.log_kind)))
        failed_df = outcomes_df.where(~is_accepted())
        status_counts, *_ = run_concurrently(
            outcomes_df.sparkSession,
            lambda: dict(outcomes_df.groupBy("status").count().collect()),
            lambda: published_table.exists()
            and published_table.upsert(
                attempts_to_published_rows(self.attempts()), self.name
            ),
            lambda: _write_csv(log_folder, audit_df, "source", "analyst"),
            lambda: _write_csv(
                self.folder / "failures.csv", failed_df, "status", "message"
            ),
        )
        accepted_count = status_counts.pop(HTTPStatus.OK, 0)
        summary = {
            "accepted": accepted_count,
            "failed": sum(status_counts.values()),
            "failures": status_counts,
        }
        (self.folder / "summary.json").write_text(json.dumps(summary))
        level = logging.WARNING if status_counts else logging.INFO
        log.log(level, "%s run %s: %s", target.environment, self.name, summary)

    def _attempt_folder(self) -> Location:
        return self.publisher.folder / f"{ATTEMPTS}.parquet" / f"run={self.name}"

    def _record(self, responses_df: DataFrame) -> None:
        run_name = lit(self.name)
        attempts_df = responses_df.withColumns(
            {
                "attempt_id": xxhash64(run_name, *CELL_KEY, "sent_at"),
                "run_id": shiftrightunsigned(xxhash64(run_name), 1),
                "posted_at": col("sent_at"),
                "message": col("body"),
            }
        ).selectExpr(*TABLE_SCHEMAS[ATTEMPTS])
        self._attempt_folder().write_rows(attempts_df.write.format("parquet"))


def _write_csv(folder: Location, cells_df: DataFrame, *extra_columns: str) -> None:
    output_df = cells_df.select(*CELL_KEY, "value", *extra_columns)
    folder.write_rows(output_df.write.format("csv").options(**CSV_OPTIONS))
