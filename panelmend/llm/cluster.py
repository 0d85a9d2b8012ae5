"""Spark execution helpers: Arrow UDFs, sharding, materialization and skew-aware joins."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, octet_length

from panelmend.folders import Location
from panelmend.llm.arrays import block_slices
from panelmend.operators.skew import HotKeys
from panelmend.session import new_scratch_path

# Maximum tasks per stage, so any process can afford to hold a few values per task in memory.
MAX_TASKS = 200_000

# Maximum broadcast size, measured in executor memory.
_BROADCAST_BYTES = 128_000_000

# Per-text operations gain nothing from large blocks, and small blocks use less memory.
_SMALL_BLOCK_BYTES = 1_000_000

_PACKAGE_DIR = Path(__file__).parent.parent
_contexts_with_package: WeakSet[SparkContext] = WeakSet()

Batches = Iterator[pa.RecordBatch]


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls as empty strings) and any ``extra_cols``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def total_text_bytes(texts_df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in small blocks of whole texts."""
    _ship_package(SparkSession.active())

    def by_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[rows]) for rows in block_slices(texts, _SMALL_BLOCK_BYTES)
            )

    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters.
    return arrow_udf(by_block, data_type).asNondeterministic()(text)


def map_groups(
    rows: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must ensure group sizes are bounded."""
    _ship_package(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_shards(
    rows: DataFrame, num_shards: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``shard``, using one task per shard.

    If there are more shards than ``MAX_TASKS``, a task processes several sequentially.
    """
    partitioned_df = rows.repartitionById(get_task_count(num_shards), "shard")
    return map_groups(partitioned_df, ["shard"], func, schema)


def get_shard_count(total_size: int, per_shard: int, at_least: int = 1) -> int:
    """Return the number of shards needed to hold ``total_size``."""
    return max(math.ceil(total_size / per_shard), at_least)


def get_task_count(parts: int) -> int:
    """Return the task count for ``parts`` units of work, clamped to ``[1, MAX_TASKS]``."""
    return min(max(parts, 1), MAX_TASKS)


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return rows.sparkSession.sparkContext.defaultParallelism


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage, so they survive executor loss."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, row_bytes: int = 32) -> DataFrame:
    """Materialize fixed-width ``rows`` and broadcast them if their count is small enough.

    This avoids shuffling the texts they are joined to. Larger tables fall back to a shuffle join.
    """
    rows = stored(rows, "lookup")
    return broadcast(rows) if is_broadcastable(rows, row_bytes) else rows


def is_broadcastable(rows: DataFrame, row_bytes: int) -> bool:
    """Count materialized, fixed-width ``rows`` and return whether they fit the broadcast limit."""
    return rows.count() * row_bytes <= _BROADCAST_BYTES


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a table with few rows per key, salting hot keys by ``spread_by``.

    Detecting hot keys takes an extra scan of ``rows``, so they should already be materialized.
    """
    return HotKeys.find(rows, keys).join(rows, lookup_df, how, spread_by)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was already loaded from an archive."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    location = Location(spark, f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip")
    location.write_bytes(buffer.getvalue())
    sc.addPyFile(location.path)
    _contexts_with_package.add(sc)
