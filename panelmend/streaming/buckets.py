"""Bucket a stream's tables by entity, so that a batch reads only the partitions it affects."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from panelmend.folders import Location
from panelmend.functions.frames import is_in_numbers
from panelmend.sinks.table import Table
from panelmend.sources.tables import Edition

BUCKET = "bucket"

_ENTITIES_PER_BUCKET = 20_000
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 16_384

# Push down up to this many entities as an IN list, so the scan also skips pages within a bucket.
_MAX_IN_LIST_ENTITIES = 500


@dataclass(frozen=True)
class EntityBuckets:
    """Hash partitioning on ``doncode`` for the tables in a stream's ``folder``."""

    folder: Location
    count: int

    @classmethod
    def of(cls, folder: Location, registry_df: DataFrame) -> "EntityBuckets":
        """Load a stream's buckets. The first run fixes their count from the registry size."""
        count_file = folder / "_buckets"
        if not count_file.exists():
            num_buckets = math.ceil(registry_df.count() / _ENTITIES_PER_BUCKET)
            count_file.write_text(
                str(min(max(num_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS))
            )
        return cls(folder, int(count_file.read_text()))

    def table(
        self, name: str, key: Sequence[str], precedence: Sequence[str] = ()
    ) -> Table:
        """Return a table partitioned by bucket. Pass rows through ``arranged`` before writing."""
        return Table(self.folder / name, [BUCKET], [BUCKET, *key], precedence)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the bucket column, then rebalance and sort to write one sorted file per bucket."""
        bucket = pmod(xxhash64("doncode"), lit(self.count)).cast("int")
        bucketed_df = df.withColumn(BUCKET, bucket).hint("rebalance", BUCKET)
        return bucketed_df.sortWithinPartitions(BUCKET, "doncode")

    def registry(self, registry_df: DataFrame) -> DataFrame:
        """Return a bucketed copy of the registry with ``doncode``, rewritten only on change."""
        bucketed_df = self.arranged(
            registry_df.withColumn("doncode", col("kpi_don_code"))
        )
        return self.table("registry", ["doncode"]).replace(
            bucketed_df, Edition.of(registry_df).checksum
        )


def build_pruning_filter(affected_df: DataFrame) -> Column:
    """Build a scan filter that matches all rows of the affected entities, and possibly others."""
    entities = (
        affected_df.select(BUCKET, "doncode").distinct().take(_MAX_IN_LIST_ENTITIES + 1)
    )
    if len(entities) > _MAX_IN_LIST_ENTITIES:
        return is_in_numbers(
            BUCKET, [row[0] for row in affected_df.select(BUCKET).distinct().collect()]
        )
    entity_filter = col("doncode").isin([row.doncode for row in entities])
    return is_in_numbers(BUCKET, {row[BUCKET] for row in entities}) & entity_filter
