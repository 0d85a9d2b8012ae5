"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Every stage except the last preserves its input columns. Null texts are treated as empty, and empty
input produces empty output. See each operator's docstring for null and duplicate id handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from panelmend.llm import credentials, exact_dedup, jaccard_join, quality, queries
from panelmend.llm.cluster import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no words or rejected by a classifier trained on ``sf_dir``'s labels."""
    features_df = quality.extract_features(
        queries.read_table(spark, sf_dir, "documents")
    )
    return queries.train_quality_model(features_df, sf_dir).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of 5-word shingles; keep each smallest id."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, keeping every row and adjusting ``n_chars`` by the change in length."""
    if "n_chars" not in docs.columns:
        return credentials.redact(docs)
    text_length = coalesce(length("text"), lit(0))
    redacted_df = credentials.redact(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its position in a 2,048-token sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each result in shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
