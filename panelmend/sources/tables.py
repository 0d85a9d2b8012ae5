"""The input tables, each stored as ``NAME.parquet`` (one file or a folder) in a data folder."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelmend.folders import Location
from panelmend.operators.indicators import Indicators
from panelmend.operators.panel import Panel
from panelmend.policy import DEFAULT_POLICY, Policy
from panelmend.session import run_concurrently

CATALOG = "indicator_catalog"
REGISTRY = "entity_registry"
VALUES = "kpi_values"
PUBLISHED = "published_values"
OVERRIDES = "manual_overrides"
FORCED = "forced_entities"
REPLIES = "api_replies"
ATTEMPTS = "post_attempts"
LOG_FILES = "run_log_files"

PANEL_TABLES = (CATALOG, REGISTRY, VALUES)

_CELL_COLUMN_TYPES = {"doncode": "string", "kpi_year": "int", "kpi_code": "string"}

TABLE_SCHEMAS = {
    CATALOG: {
        "kpi_code": "string",
        "kpi_note": "string",
        "kpi_name": "string",
        "details": "struct<section:string,unit:string,parent_code:string>",
    },
    REGISTRY: {
        "kpi_don_code": "string",
        "nso_don_name": "string",
        "nso_zon_name": "string",
        "iso_3": "string",
    },
    VALUES: {
        "seq": "bigint",
        **_CELL_COLUMN_TYPES,
        "value": "string",
        "saved_at": "timestamp",
    },
    PUBLISHED: {
        "seq": "bigint",
        **_CELL_COLUMN_TYPES,
        "value": "bigint",
        "source": "string",
    },
    OVERRIDES: {
        "seq": "bigint",
        **_CELL_COLUMN_TYPES,
        "value": "bigint",
        "entered_at": "timestamp",
        "reason": "string",
    },
    FORCED: {"doncode": "string", "reason": "string"},
    REPLIES: {
        "reply_id": "bigint",
        "endpoint": "string",
        "kpi_code": "string",
        "kpi_year": "int",
        "page_id": "bigint",
        "fetched_at": "timestamp",
        "status": "int",
        "body": "string",
    },
    ATTEMPTS: {
        "attempt_id": "bigint",
        "run_id": "bigint",
        "posted_at": "timestamp",
        **_CELL_COLUMN_TYPES,
        "value": "bigint",
        "source": "string",
        "analyst": "string",
        "status": "int",
        "message": "string",
    },
    LOG_FILES: {"path": "string", "content": "string"},
}

# Maps a stored type to the declared type that Spark can read it as without loss.
_COMPATIBLE_TYPES = {"int": "bigint", "timestamp_ntz": "timestamp"}


class SchemaError(ValueError):
    """Raised when an input table is missing a column or has a column of the wrong type."""


def get_schema_ddl(table: str, columns: Sequence[str] = ()) -> str:
    """Return the declared schema of an input table, or a subset of its ``columns``, as DDL."""
    return ", ".join(
        f"{column} {TABLE_SCHEMAS[table][column]}"
        for column in columns or TABLE_SCHEMAS[table]
    )


@dataclass(frozen=True)
class Edition:
    """Identifies a table snapshot by its checksum and latest file modification time."""

    checksum: str
    landed_micros: int

    @classmethod
    def of(cls, df: DataFrame) -> "Edition":
        """Compute the edition of ``df``, which must be read directly from files."""
        checksum, landed_micros = df.selectExpr(
            "sum(CAST(xxhash64(*) AS decimal(28)))",
            "unix_micros(max(_metadata.file_modification_time))",
        ).first()
        return cls(f"{int(checksum or 0) % 2**64:016x}", landed_micros or 0)


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in a data folder with their declared schemas."""

    spark: SparkSession
    folder: str
    policy: Policy = DEFAULT_POLICY

    def location(self, table: str) -> Location:
        """Return the storage location of ``table``."""
        return Location(self.spark, str(self.folder)) / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read all rows of ``table``."""
        df = self.spark.read.schema(get_schema_ddl(table)).parquet(
            self.location(table).path
        )
        return df.selectExpr(*TABLE_SCHEMAS[table])

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read ``table`` as a stream that picks up new files as they arrive."""
        location = self.location(table)
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        source_path = (
            location.path if location.is_folder() else f"{location.path[:-1]}[t]"
        )
        reader = self.spark.readStream.schema(get_schema_ddl(table))
        stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            source_path
        )
        return stream_df.selectExpr(*TABLE_SCHEMAS[table])

    def checked(self, *tables: str) -> "Inputs":
        """Validate ``tables`` against their declared schemas and return ``self``."""
        errors_per_table = run_concurrently(
            self.spark, *[partial(self._problems, table) for table in tables]
        )
        errors = [error for table_errors in errors_per_table for error in table_errors]
        if errors:
            raise SchemaError("; ".join(errors))
        return self

    def indicators(self) -> Indicators:
        """Load the indicators from the catalog."""
        return Indicators.load(self.read(CATALOG), self.policy)

    def panel(self) -> Panel:
        """Build the panel from the saved values."""
        return Panel(
            self.read(VALUES), self.read(REGISTRY), self.indicators(), self.policy
        )

    def _problems(self, table: str) -> list[str]:
        actual_types = dict(self.spark.read.parquet(self.location(table).path).dtypes)
        return [
            f"{table}.{column} must be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in TABLE_SCHEMAS[table].items()
            if expected_type
            not in (
                actual_types.get(column),
                _COMPATIBLE_TYPES.get(actual_types.get(column)),
            )
        ]
