"""Versioned output tables that stay consistent when a job is interrupted or rerun.

Spark's overwrite mode deletes a table before it writes the new one, and its append mode duplicates
rows on a rerun. Every write here therefore goes to a new ``version=N`` folder and ends with a small
commit file listing the folders that now make up the table. Readers use the latest commit. Nothing
is ever deleted, and concurrent writers are not supported.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from panelmend.folders import Location
from panelmend.functions.frames import quote_identifier
from panelmend.session import new_scratch_path

# Identifies a write so that a replayed batch can be detected.
BatchId = int | str | None

_VERSION = "version"
_COMMIT_FILE = "_commit.json"

# Appended versions are compacted into one once the version count exceeds this limit.
_MAX_APPENDED = 32

# Above this upsert-to-base size ratio, ranking all rows is faster than isolating the upserted keys.
_LARGE_SHARE = 0.2


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    batch: BatchId = None
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()


@dataclass(frozen=True)
class Table:
    """A table that supports full or per-year overwrite, append, and upsert by ``key``.

    Upserts are merge-on-read: only the given rows are written, and each key resolves at read time
    to the row with the highest ``precedence`` (a list of SQL expressions), with ties going to the
    latest write. Reads are snapshots, so later writes do not affect a returned DataFrame.
    """

    location: Location
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._commit().schema is not None

    def last_batch(self) -> BatchId:
        """Return the batch ID of the latest commit."""
        return self._commit().batch

    def has_taken(self, batch: BatchId) -> bool:
        """Return whether ``batch`` is the most recently committed batch."""
        return batch is not None and self.last_batch() == batch

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``filter_df`` on all of its columns."""
        commit = self._commit()
        return self._read(commit, commit.folders, filter_df)

    def last_write(self) -> DataFrame:
        """Read the rows added by the latest write."""
        commit = self._commit()
        return self._read(
            commit, [f for f in commit.folders if _parse_version(f) == commit.version]
        )

    def before_last_write(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Read the table like ``read``, excluding the rows added by the latest write."""
        commit = self._commit()
        earlier_folders = [
            f for f in commit.folders if _parse_version(f) < commit.version
        ]
        return self._read(commit, earlier_folders, filter_df)

    def replace(self, rows: DataFrame, batch: BatchId = None) -> DataFrame:
        """Overwrite the table with ``rows`` unless ``batch`` is a replay, then read it back."""
        if not self.has_taken(batch):
            self._write(rows, [], batch)
        return self.read()

    def replace_years(self, rows: DataFrame, years: Iterable[int]) -> DataFrame:
        """Overwrite only the partitions for ``years`` with ``rows`` and return their contents."""
        if list(self.partition_by[:1]) != ["kpi_year"]:
            raise ValueError(f"{self.location.path} is not divided by year")
        years = list(years)
        in_years = col("kpi_year").isin(years)
        self.replace_parts(rows.where(in_years), years)
        return self.read().where(in_years)

    def replace_parts(
        self, rows: DataFrame, parts: Iterable, batch: BatchId = None
    ) -> None:
        """Atomically drop the top-level partitions with values in ``parts`` and add ``rows``."""
        dropped_suffixes = tuple(
            f"/{self.partition_by[0]}={partition}" for partition in parts
        )
        retained_folders = [
            folder
            for folder in self._commit().folders
            if not folder.endswith(dropped_suffixes)
        ]
        self._write(rows, retained_folders, batch)

    def append(self, rows: DataFrame, batch: BatchId = None) -> None:
        """Append ``rows`` unless ``batch`` is a replay."""
        if not self.has_taken(batch):
            self._merge_small_versions()
            self._write(rows, self._commit().folders, batch)

    def upsert(self, rows: DataFrame, batch: BatchId = None) -> None:
        """Insert or update ``rows``, whose keys must be unique and contain no nulls."""
        if not self.key:
            raise ValueError(f"{self.location.path} has no key to upsert by")
        self.append(rows, batch)

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted version folders that a retention job may delete."""
        commit = self._commit()
        live_versions = {_parse_version(folder) for folder in commit.folders}
        unused_versions = [
            v for v in self._versions() if v < commit.version and v not in live_versions
        ]
        return [self._folder(version).path for version in unused_versions]

    def _read(
        self,
        commit: _Commit,
        folders: Sequence[str],
        filter_df: DataFrame | None = None,
    ) -> DataFrame:
        if commit.schema is None:
            raise FileNotFoundError(f"there is no table at {self.location.path}")
        schema = StructType.fromJson(commit.schema)
        columns = [quote_identifier(name) for name in schema.fieldNames()]
        rows = self.location.spark.read.load(
            [(self.location / folder).path for folder in folders],
            self.file_format,
            schema.add(_VERSION, "long"),
            basePath=self.location.path,
            **self.options,
        )
        if filter_df is not None:
            rows = rows.join(filter_df, filter_df.columns, "semi")
        return self._settle_upserts(rows, commit, folders).selectExpr(*columns)

    def _settle_upserts(
        self, rows: DataFrame, commit: _Commit, folders: Sequence[str]
    ) -> DataFrame:
        key = list(commit.key)
        base_folders, delta_folders = _split_oldest_version(folders)
        if not (key and delta_folders):
            return rows
        if commit.precedence and self._size(delta_folders) > _LARGE_SHARE * self._size(
            base_folders
        ):
            return _deduplicate_by_precedence(rows, commit)
        # Deduplicate only the upserted keys, so that the bulk of the table skips the window.
        in_base = col(_VERSION) == _parse_version(base_folders[0])
        base_df = rows.where(in_base)
        candidates_df = rows.where(~in_base)
        upserted_keys_df = candidates_df.select(key)
        if commit.precedence:
            candidates_df = candidates_df.unionByName(
                base_df.join(upserted_keys_df, key, "semi")
            )
        return base_df.join(upserted_keys_df, key, "anti").unionByName(
            _deduplicate_by_precedence(candidates_df, commit)
        )

    def _write(
        self, rows: DataFrame, retained_folders: list[str], batch: BatchId = None
    ) -> None:
        version = max(self._versions(), default=0) + 1
        name = f"{_VERSION}={version}"
        folder = self._folder(version)
        rows.write.save(
            folder.path,
            self.file_format,
            partitionBy=list(self.partition_by),
            **self.options,
        )
        new_folders = [name]
        if self.partition_by:
            new_folders = [
                f"{name}/{partition}"
                for partition in folder.names()
                if "=" in partition
            ]
        schema = rows.schema.jsonValue()
        commit = _Commit(
            version,
            retained_folders + new_folders,
            schema,
            batch,
            self.key,
            self.precedence,
        )
        (folder / _COMMIT_FILE).write_text(json.dumps(asdict(commit)))

    def _merge_small_versions(self) -> None:
        """Compact the appended versions into one, including the base once they exceed its size."""
        commit = self._commit()
        if len({_parse_version(folder) for folder in commit.folders}) <= _MAX_APPENDED:
            return
        base_folders, delta_folders = _split_oldest_version(commit.folders)
        if self._size(delta_folders) > self._size(base_folders):
            base_folders, delta_folders = [], commit.folders
        self._write(self._read(commit, delta_folders), base_folders, commit.batch)

    def _size(self, folders: list[str]) -> int:
        return sum((self.location / folder).size() for folder in folders)

    def _folder(self, version: int) -> Location:
        return self.location / f"{_VERSION}={version}"

    def _versions(self) -> list[int]:
        names = self.location.names()
        return sorted(
            _parse_version(name) for name in names if name.startswith(f"{_VERSION}=")
        )

    def _commit(self) -> _Commit:
        for version in reversed(self._versions()):
            commit_file = self._folder(version) / _COMMIT_FILE
            if commit_file.exists():
                return _Commit(**json.loads(commit_file.read_text()))
        return _Commit()


def resolve_output_folder(
    spark: SparkSession, out: str | None, purpose: str
) -> Location:
    """Return the folder ``out``, or a new one in the shared scratch space if ``out`` is unset."""
    return Location(spark, str(out) if out else new_scratch_path(spark, purpose))


def get_output_table(
    spark: SparkSession, out: str | None, name: str, partition_by: Sequence[str] = ()
) -> Table:
    """Return the table ``name`` in the output folder."""
    return Table(resolve_output_folder(spark, out, name) / name, partition_by)


def _deduplicate_by_precedence(rows: DataFrame, commit: _Commit) -> DataFrame:
    # Each key has at most one row per version, so the window partitions stay small.
    sort_order = [
        expr(expression).desc() for expression in (*commit.precedence, _VERSION)
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*commit.key).orderBy(sort_order)
    )
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def _split_oldest_version(folders: Sequence[str]) -> tuple[list[str], list[str]]:
    oldest_version = min(map(_parse_version, folders), default=0)
    base_folders = [
        folder for folder in folders if _parse_version(folder) == oldest_version
    ]
    return base_folders, [
        folder for folder in folders if _parse_version(folder) > oldest_version
    ]


def _parse_version(folder: str) -> int:
    return int(folder.partition("/")[0].removeprefix(f"{_VERSION}="))
