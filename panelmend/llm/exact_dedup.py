"""Exact deduplication with an extendible hash index, built using only Spark SQL functions.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as
empty. A text's *key* is the hash of this normalized form. The index is stored in a shared folder::

    index.json    the directory's global depth and the number of bits in a key
    directory/    maps each slot (the leading bits of a key) to the pages of its bucket
    pages/        one entry per document, in key order; only the first duplicate stores the text

A bucket over capacity is split on the next key bit, doubling the directory if necessary. Every
bucket is therefore a key range that a single task can process. Duplicates share a key and cannot be
split, so their bucket gets overflow pages instead, each processed by its own task. Keys are used
only for partitioning: tasks compare the full text and resolve hash collisions by chaining.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    from_json,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from panelmend.folders import Location
from panelmend.functions.frames import is_in_numbers
from panelmend.llm.cluster import (
    get_parallelism,
    broadcast_if_small,
    salted_join,
    stored,
    select_texts,
)
from panelmend.sinks.table import resolve_output_folder

# The directory has at most 2 ** _MAX_DEPTH slots, so it can be collected and broadcast. Buckets
# that still exceed capacity at that depth get overflow pages.
_MAX_DEPTH = 20

# Additional split levels allowed beyond the depth that uniformly distributed keys would need.
_EXTRA_DEPTH = 3

# Per-entry overhead in bytes, excluding the text.
_ENTRY_BYTES = 64

# Maximum number of pages in a lookup's scan filter. Larger lookups fall back to a full scan.
_MAX_LISTED_PAGES = 10_000


@dataclass(frozen=True)
class Bucket:
    """A range of keys whose leading ``depth`` bits equal ``prefix``; ``load`` is its size in bytes."""

    prefix: int
    depth: int
    load: int


def build_directory(prefix_loads: list[int], capacity: int) -> list[Bucket]:
    """Return the bucket for each slot, given the load of every key prefix at the maximum depth."""
    max_depth = len(prefix_loads).bit_length() - 1

    def make_bucket(prefix: int, depth: int) -> Bucket:
        span = 1 << (max_depth - depth)
        return Bucket(
            prefix, depth, sum(prefix_loads[prefix * span : (prefix + 1) * span])
        )

    directory, global_depth = [make_bucket(0, 0)], 0
    pending = list(directory)
    while pending:
        bucket = pending.pop()
        if bucket.load <= capacity or bucket.depth == max_depth:
            continue
        if bucket.depth == global_depth:
            directory, global_depth = [
                entry for entry in directory for _ in (0, 1)
            ], global_depth + 1
        for bit in (0, 1):
            child = make_bucket(2 * bucket.prefix + bit, bucket.depth + 1)
            num_slots = 1 << (global_depth - child.depth)
            directory[child.prefix * num_slots : (child.prefix + 1) * num_slots] = [
                child
            ] * num_slots
            pending.append(child)
    return directory


def normalize_text(text: Column) -> Column:
    """Collapse whitespace for comparison. The regex skips single spaces, which would not change."""
    text = coalesce(text.cast("string"), lit(""))
    return regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


@dataclass(frozen=True)
class HashIndex:
    """A persisted extendible hash index over the texts of a corpus."""

    location: Location
    global_depth: int
    key_bits: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        *,
        page_bytes: int = 32_000_000,
        key_bits: int = 63,
    ) -> "HashIndex":
        """Index every row into a new shared ``folder`` or scratch space, shuffling the text once."""
        spark = docs.sparkSession
        entries = _with_hash_key(docs, key_bits)
        prefix_loads, capacity = _compute_prefix_loads(entries, key_bits, page_bytes)
        directory = build_directory(prefix_loads, capacity)
        metadata = {
            "global_depth": len(directory).bit_length() - 1,
            "key_bits": key_bits,
        }
        index = cls(resolve_output_folder(spark, folder, "hash-index"), **metadata)
        page_table, num_pages = _build_page_table(spark, directory, capacity)
        page_table.write.parquet((index.location / "directory").path)
        salt = pmod(xxhash64("doc_id", spark_partition_id()), col("pages"))
        paged_df = index._with_bucket(entries).select(
            (col("first_page") + salt).cast("int").alias("page"),
            (col("pages") > 1).alias("overflows"),
            *entries.columns,
        )
        deduplicated_df = _deduplicate_pages(
            paged_df.repartitionById(num_pages, "page")
        )
        deduplicated_df.write.parquet(
            (index.location / "pages").path, compression="zstd"
        )
        (index.location / "index.json").write_text(json.dumps(metadata))
        return index

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "HashIndex":
        """Open the existing index in ``folder``."""
        location = Location(spark, folder)
        return cls(location, **json.loads((location / "index.json").read_text()))

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

        Exactly one row is kept per distinct text, even if entire rows are duplicated. It has the
        smallest id, with null ids sorted last.
        """
        entries = self._read("pages")
        overflow_entries = entries.where("overflows").drop(
            "keep_id", "group_size", "text"
        )
        merged_df = stored(
            _merge_overflow_pages(entries).drop("text", "text_sha256"), "overflow"
        )
        resolved_df = overflow_entries.join(merged_df, ["page", "key", "chain"])
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        return (
            entries.where("NOT overflows")
            .select(columns)
            .unionByName(
                resolved_df.withColumn("kept", expr("kept AND leads")).select(columns)
            )
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the indexed ``keep_id`` for the ``docs`` whose text is in the index.

        The directory is used to prune the scan to pages that could contain a match.
        """
        probes = stored(_with_hash_key(docs, self.key_bits), "probes")
        entries = self._pages_for(probes)
        columns = ["key", "text", "keep_id"]
        canonical_df = entries.where("kept AND NOT overflows").select(columns)
        canonical_df = canonical_df.unionByName(
            _merge_overflow_pages(entries).where("leads").select(columns)
        )
        matches = salted_join(probes, canonical_df, ["key", "text"], spread_by="doc_id")
        return matches.select("doc_id", "keep_id")

    def _pages_for(self, probes: DataFrame) -> DataFrame:
        buckets = self._with_bucket(probes).select("first_page", "pages").distinct()
        pages = buckets.selectExpr(
            "explode(sequence(first_page, first_page + pages - 1))"
        )
        page_ids = [page for (page,) in pages.take(_MAX_LISTED_PAGES + 1)]
        entries = self._read("pages")
        return (
            entries.where(is_in_numbers("page", page_ids))
            if len(page_ids) <= _MAX_LISTED_PAGES
            else entries
        )

    def _with_bucket(self, entries: DataFrame) -> DataFrame:
        slot = shiftright("key", self.key_bits - self.global_depth)
        return entries.withColumn("slot", slot).join(
            broadcast(self._read("directory")), "slot", "left"
        )

    def _read(self, name: str) -> DataFrame:
        return self.location.spark.read.parquet((self.location / name).path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one unmodified row of ``docs`` for each distinct normalized text."""
    dedup_results = (
        HashIndex.build(docs).verdicts().withColumnRenamed("doc_id", "listed")
    )
    dropped_ids = broadcast_if_small(
        dedup_results.where("NOT kept").select("listed").distinct()
    )
    rows = docs.select(struct("*").alias("doc"), "doc_id")
    id_matches = col("doc_id").eqNullSafe(col("listed"))
    result_df = rows.join(dropped_ids, id_matches, "anti").select("doc")

    # A null or duplicate id can belong to both a dropped and a kept row, so match on digest too.
    kept_df = dedup_results.where("kept").selectExpr("listed AS doc_id", "text_sha256")
    ambiguous_ids = broadcast_if_small(
        kept_df.join(dropped_ids, id_matches, "semi").toDF("listed", "digest"), 160
    )
    if not ambiguous_ids.isEmpty():
        digest = sha2(normalize_text(col("doc.text")), 256)
        rows_by_digest = rows.join(
            ambiguous_ids, id_matches & (digest == col("digest"))
        ).groupBy("digest")
        result_df = result_df.union(
            rows_by_digest.agg(min_by("doc", to_json("doc"))).drop("digest")
        )
    return result_df.select("doc.*")


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    texts = select_texts(docs).withColumn("text", normalize_text(col("text")))
    return texts.withColumn("key", shiftrightunsigned(xxhash64("text"), 64 - key_bits))


def _compute_prefix_loads(
    entries: DataFrame, key_bits: int, page_bytes: int
) -> tuple[list[int], int]:
    """Return the bytes per key prefix and a page capacity small enough to use all cores."""
    entry_size = octet_length("text") + _ENTRY_BYTES
    sizes = stored(entries.select("key", entry_size.alias("size")), "entry-sizes")
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    capacity = min(page_bytes, math.ceil(total_bytes / get_parallelism(entries)))
    depth = min(
        math.ceil(math.log2(total_bytes / capacity)) + _EXTRA_DEPTH,
        _MAX_DEPTH,
        key_bits,
    )
    prefix_loads = dict(
        sizes.groupBy(shiftright("key", key_bits - depth)).sum("size").collect()
    )
    return [prefix_loads.get(prefix, 0) for prefix in range(1 << depth)], capacity


def _build_page_table(
    spark: SparkSession, directory: list[Bucket], capacity: int
) -> tuple[DataFrame, int]:
    """Return the directory as a DataFrame, with pages numbered in key order, and the page count."""
    bucket_metadata, total_pages = {}, 0
    for bucket in dict.fromkeys(directory):
        num_pages = max(math.ceil(bucket.load / capacity), 1)
        bucket_metadata[bucket] = {
            "local_depth": bucket.depth,
            "first_page": total_pages,
            "pages": num_pages,
        }
        total_pages += num_pages
    slots = from_json(
        lit(json.dumps([bucket_metadata[bucket] for bucket in directory])),
        "array<struct<local_depth: int, first_page: int, pages: int>>",
    )
    page_table = spark.range(1, numPartitions=1).select(
        posexplode(slots).alias("slot", "bucket")
    )
    return page_table.select("slot", "bucket.*"), total_pages


def _deduplicate_pages(entries: DataFrame) -> DataFrame:
    """Deduplicate within each page. All windows share a single sort by key, text and id."""
    ordered_window = _id_ordered_window("doc_id", "page", "key", "text")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = entries.withColumns(
        {
            "keep_id": F.min("doc_id").over(full_window),
            "group_size": count("*").over(full_window),
            "kept": row_number().over(ordered_window) == 1,
        }
    )
    chain_position = dense_rank().over(
        Window.partitionBy("page", "key").orderBy("text")
    )
    return (
        flagged_df.withColumn("chain", chain_position)
        .withColumn("text_sha256", sha2("text", 256))
        .withColumn("text", when(col("kept"), col("text")))
    )


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """Return each overflow page's kept entries, with duplicate groups merged across pages."""
    ordered_window = _id_ordered_window("keep_id", "key", "text")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.where("kept AND overflows").select(
        *["page", "key", "chain", "text", "text_sha256"],
        F.min("keep_id").over(full_window).alias("keep_id"),
        F.sum("group_size").over(full_window).alias("group_size"),
        (row_number().over(ordered_window) == 1).alias("leads"),
    )


def _id_ordered_window(id_column: str, *partition_columns: str) -> WindowSpec:
    return Window.partitionBy(*partition_columns).orderBy(asc_nulls_last(id_column))
