"""Queries that run each operator on a full table in a data directory and return compact, verifiable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    raise_error,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from panelmend.llm import (
    credentials,
    embedding_dedup,
    jaccard_join,
    packing,
    quality,
    sentence_pieces,
    token_counts,
    warc,
)
from panelmend.llm.exact_dedup import HashIndex
from panelmend.llm.language_model import NgramModel

# Documents are assigned to folds by a hash of their id. This fold is excluded from training.
_HELD_OUT_FOLD = 2
_LANGUAGE_MODEL_FOLDS = 7
_QUALITY_FOLDS = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def linked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong finding counts by kind, their digest, and all finding spans.

    A strong finding's span covers the full match, so an assignment's span starts at the name.
    """
    findings_df = credentials.find_credentials(read_table(spark, data_dir, "documents"))
    strong_findings = F.filter("findings", lambda finding: finding.strong)
    strong_kinds = [
        pattern.kind for pattern in credentials.CREDENTIAL_PATTERNS if pattern.strong
    ]
    kind_order = lit([pattern.kind for pattern in credentials.CREDENTIAL_PATTERNS])

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda finding: finding.kind == kind)).cast(
            "long"
        )

    def to_span(finding: Column) -> Column:
        start = when(finding.strong, finding.match_start).otherwise(finding.start)
        return struct(
            start.alias("start"),
            array_position(kind_order, finding.kind).alias("rank"),
            concat_ws(":", finding.kind, start, finding.end).alias("text"),
        )

    def format_spans(findings: Column) -> Column:
        return array_join(sort_array(transform(findings, to_span))["text"], ",")

    return findings_df.select(
        "doc_id",
        *[count_findings(kind).alias(f"n_{kind}") for kind in strong_kinds],
        sha2(format_spans(strong_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the placement of each piece of ``docs``, with its token ids replaced by a checksum."""
    pieces = packing.split_into_pieces(docs)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the placement of each piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(_LANGUAGE_MODEL_FOLDS)
    model = NgramModel.train(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def train_quality_model(features_df: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality ranking model on ``features_df``, using the labels from 3 of 4 folds."""
    labels_df = read_table(features_df.sparkSession, data_dir, "labels")
    return quality.fit_from_labels(
        features_df, labels_df.where(~_is_held_out(_QUALITY_FOLDS))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score in [0, 1] and whether it meets the accept threshold."""
    features_df = quality.extract_features(read_table(spark, data_dir, "documents"))
    scored_df = features_df.select(
        "doc_id",
        _is_held_out(_QUALITY_FOLDS).alias("held_out"),
        train_quality_model(features_df, data_dir).score().alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.ACCEPT_THRESHOLD).cast("int")
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    encoded_df = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), decoded=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids").cast("binary"), lit(b"[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by exact text and return, for each document, which copy is retained."""
    return HashIndex.build(read_table(spark, data_dir, "documents")).verdicts()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back, failing on any corrupt record."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"))
    records = warc.resolve_revisits(warc.read_archives(archives).drop("payload"))
    parse_error = raise_error(format_string("%s at %d: %s", "path", "offset", "error"))
    validated_type = when(col("error").isNull(), col("record_type")).otherwise(
        parse_error
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        validated_type.alias("record_type"),
        "refers_to",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest id in each document's connected component of near duplicates."""
    return jaccard_join.find_similar_components(
        read_table(spark, data_dir, "documents")
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total, title, body and per-line token counts."""
    counts_df = token_counts.count_by_section(read_table(spark, data_dir, "documents"))
    return counts_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sections[0].n_tokens AS title_tokens",
        "n_tokens - n_outside - sections[0].n_tokens AS body_tokens",
        "aggregate(sections.n_crossing, 0L, (total, count) -> total + count) AS n_crossing",
        "sections",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the retained member of its component."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. A null ``doc_id`` is never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(_HELD_OUT_FOLD)
