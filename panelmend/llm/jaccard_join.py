"""An exact Jaccard self-join on word shingles, using a token-group matrix.

1. Shingle sets are losslessly reduced to their shared tokens (``shared_shingles``).
2. Similar documents are clustered into *groups*: each joins the best leader that it is similar to.
   A group is therefore already connected, and even a huge one needs no pairwise comparisons.
3. Groups are assigned to buckets (``rack``) made of size-bounded partitions (``shelf``), with
   similar groups colocated. A partition's matrix holds the token union of each of its groups
   (``token_groups``).
4. Each document is a query. Prefix filtering routes it to the partitions where another group has
   one of its rarest tokens, as every similar document must. There the matrix bounds its overlap
   with all groups, and only the candidate groups are verified member by member.

Hashing only affects grouping and partitioning, and so the amount of work, never the result.
Duplicates share their LSH keys, leader, group, bucket and tokens, so those joins are salted.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelmend.llm.cluster import broadcast_if_small, map_batches, salted_join, stored
from panelmend.llm.components import with_component_id
from panelmend.llm.shared_shingles import RARITY_SHIFT, build_reduced_sets
from panelmend.llm.token_groups import is_similar, keep_similar, link_groups

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80

# Each round yields one candidate leader. A document that matches none forms its own group.
_MINHASH_ROUNDS = 6

# Fixed cost of processing one document in a partition's task, measured in tokens.
_DOCUMENT_OVERHEAD = 256

_SET_COLUMNS = ["n_shingles", "tokens", "weights"]


def find_similar_components(
    docs: DataFrame,
    *,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    shelf_tokens: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle set holds the distinct runs
    of ``width`` words, or the whole text if it is shorter. Two documents are linked if their
    Jaccard similarity is at least ``percent`` percent. Null texts and texts without words are never
    linked. Neither are rows with a null id, whose component is null. Rows with the same id belong
    to the same component.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("the width must be positive, and the percentage from 1 to 100")
    numbered = build_reduced_sets(docs, width, percent).withColumn(
        "row", monotonically_increasing_id()
    )
    sets = stored(numbered, "shingle-sets")
    members = stored(
        _assign_groups(sets.where("size(tokens) > 0").dropna(), percent), "groups"
    )
    links = members.select("doc_id", "group").union(
        _find_group_links(members, percent, shelf_tokens)
    )
    return with_component_id(sets.select("doc_id", "n_shingles"), "doc_id", links)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id of each component. Columns are unchanged."""
    components = find_similar_components(docs, width=width, percent=percent)
    duplicate_ids = broadcast_if_small(
        components.where("doc_id != component_id").select("doc_id")
    )
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def _assign_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Add ``group`` and ``anchor``, a token that similar groups tend to share, to ``sets``.

    Documents of similar size with the same MinHash token get the same candidate leader: the one
    with the smallest fraction of unique text, which best approximates their common original.
    """
    rank = struct((-col("n_shared") / col("n_shingles")).alias("own"), "doc_id", "row")
    lsh_keys = [
        xxhash64(
            lit(seed),
            _minhash_token(seed),
            floor(log2("n_shingles") + seed / _MINHASH_ROUNDS),
        )
        for seed in range(_MINHASH_ROUNDS)
    ]
    lsh_keys.append(xxhash64("tokens", "n_shingles"))
    keyed = sets.select(
        "row", rank.alias("rank"), explode(array(*lsh_keys)).alias("ballot")
    )
    keyed = stored(keyed, "ballots")
    leaders = stored(
        keyed.groupBy("ballot").agg(F.min("rank").alias("offer")), "leaders"
    )
    with_leaders = salted_join(keyed, leaders, ["ballot"], spread_by="row").where(
        "row != offer.row"
    )
    candidates = stored(with_leaders.select("row", "offer").distinct(), "offers")
    member_sets = sets.select("row", struct(*_SET_COLUMNS).alias("member"))
    leader_sets = sets.select(
        col("row").alias("leader_row"), struct(*_SET_COLUMNS).alias("leader")
    )
    with_leader_row = candidates.withColumn("leader_row", col("offer.row"))
    pairs = salted_join(
        with_leader_row, leader_sets, ["leader_row"], spread_by="row"
    ).join(member_sets, "row")
    matches = map_batches(
        pairs.select("row", "offer", "member", "leader"),
        partial(keep_similar, percent),
        candidates.schema.toDDL(),
    )
    best_leaders = matches.groupBy("row").agg(F.min("offer")["doc_id"].alias("leader"))
    return sets.join(best_leaders, "row", "left").select(
        *sets.columns,
        coalesce("leader", "doc_id").alias("group"),
        _minhash_token(_MINHASH_ROUNDS, by_frequency=True).alias("anchor"),
    )


def _minhash_token(seed: int, by_frequency: bool = False) -> Column:
    """Sample one token of a set by weighted MinHash, so similar sets tend to get the same one."""
    frequency = f"pow(2, shiftright(token, {RARITY_SHIFT}))" if by_frequency else "1"
    uniform = f"(shiftrightunsigned(xxhash64(token, {seed}), 12) + 1) / pow(2, 52)"
    weighted_hash = f"-ln({uniform}) / weight / {frequency}"
    return expr(
        f"array_min(zip_with(tokens, weights, (token, weight) -> ({weighted_hash}, token))).token"
    )


def _find_group_links(members: DataFrame, percent: int, shelf_tokens: int) -> DataFrame:
    """Return enough links to connect every two groups that have a pair of similar members."""
    partitioned = stored(_partition_members(members, shelf_tokens), "shelves")
    routes = stored(_route_queries(partitioned, percent), "visits")
    # A task handles one partition and one batch of its bucket's queries, so both sides are bounded.
    batch_count = ceil(F.sum("load") / shelf_tokens).cast("int").alias("batches")
    buckets = stored(routes.groupBy("rack").agg(batch_count), "racks")
    batched = salted_join(routes, buckets, ["rack"], spread_by="row")
    queries = batched.join(
        partitioned.select("row", "group", *_SET_COLUMNS), "row"
    ).select(
        "rack",
        _explode_range("shelves", "shelf"),
        _hash_bucket("row", "batches", "batch"),
        "group",
        *_SET_COLUMNS,
    )
    indexed = salted_join(partitioned, buckets, ["rack"], spread_by="row").select(
        "rack", "shelf", _explode_range("batches", "batch"), "group", *_SET_COLUMNS
    )
    task_key = ["rack", "shelf", "batch"]
    return (
        indexed.toDF(*indexed.columns)
        .groupBy(task_key)
        .cogroup(queries.toDF(*queries.columns).groupBy(task_key))
        .applyInArrow(
            lambda index_rows, query_rows: link_groups(percent, index_rows, query_rows),
            "group long, other long",
        )
    )


def _partition_members(members: DataFrame, shelf_tokens: int) -> DataFrame:
    """Add each member's bucket (``rack``), partition count (``shelves``) and partition (``shelf``).

    A large group gets its own bucket. A small group is not split; its anchor picks its partition.
    """
    partition_count = ceil(F.sum("load") / shelf_tokens).cast("int")
    groups = (
        members.withColumn("load", _document_cost())
        .groupBy("group")
        .agg(
            min_by("anchor", "row").alias("anchor"),
            F.sum("load").alias("load"),
            partition_count.alias("shelves"),
        )
    )
    groups = stored(groups, "group-loads")
    anchors = (
        groups.where("shelves = 1")
        .groupBy("anchor")
        .agg(partition_count.alias("racks"))
    )
    shared_bucket = xxhash64("anchor", pmod(xxhash64("group"), "racks"))
    bucket = when(col("shelves") > 1, xxhash64("group")).otherwise(shared_bucket)
    anchored = salted_join(groups, anchors, ["anchor"], spread_by="group", how="left")
    assignments = anchored.select("group", "shelves", bucket.alias("rack"))
    return salted_join(members, assignments, ["group"], spread_by="row").select(
        "row",
        "group",
        "n_shared",
        *_SET_COLUMNS,
        "shelves",
        "rack",
        _hash_bucket("row", "shelves", "shelf"),
    )


def _route_queries(partitioned: DataFrame, percent: int) -> DataFrame:
    """Pair each query with the buckets that may hold a similar, no larger document of another group.

    This is prefix filtering: the whole intersection of two similar sets lies at or after their
    rarest common token. For a threshold t, it covers at least t of the larger set and
    2t / (1 + t) of the smaller.
    """
    postings = partitioned.withColumn(
        "token", explode(_prefix_tokens(2 * percent, 100 + percent))
    )
    inverted_index = postings.groupBy("token", "rack").agg(
        F.max("shelves").alias("shelves"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
    )
    size = col("n_shingles")
    smallest = col("smallest")
    token = explode(_prefix_tokens(percent, 100)).alias("token")
    queries = partitioned.withColumn("load", _document_cost()).select(
        "row", "group", "n_shared", "n_shingles", "load", token
    )
    return (
        salted_join(
            queries,
            stored(inverted_index, "rack-directory"),
            ["token"],
            spread_by="row",
        )
        .where(~col("only_group").eqNullSafe(col("group")))
        .where((smallest <= size) & (100 * col("largest") >= percent * size))
        .where(is_similar(col("n_shared"), size, smallest, percent))
        .select("row", "rack", "shelves", "load")
        .distinct()
    )


def _prefix_tokens(numerator: int, denominator: int) -> Column:
    """Return the tokens that start a suffix of at least ``numerator / denominator`` of the set."""
    prefix_length = f"""aggregate(
        weights,
        named_struct('ahead', n_shared, 'count', 0),
        (so_far, weight) -> named_struct(
            'ahead', so_far.ahead - weight,
            'count', so_far.count + int({denominator} * so_far.ahead >= {numerator} * n_shingles)),
        so_far -> so_far.count)"""
    return F.slice("tokens", 1, expr(prefix_length))


def _document_cost() -> Column:
    return F.size("tokens") + _DOCUMENT_OVERHEAD


def _hash_bucket(key_col: str, count_col: str, output_col: str) -> Column:
    return (
        pmod(xxhash64(key_col, lit(output_col)), count_col)
        .cast("int")
        .alias(output_col)
    )


def _explode_range(count_col: str, output_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1)).alias(output_col)
