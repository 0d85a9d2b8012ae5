import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from panelmend.llm.cluster import stored
from tests.helpers import collect_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, read_sample_rows


def test_each_stage_removes_only_expected_rows(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    labels = dict(read_sample_rows(sample_dir, "labels", ["doc_id", "quality"]))
    high_quality_docs = [
        text.split() for doc_id, text in rows if labels.get(doc_id) and len(text) > 3000
    ]
    text, other_text = (
        " ".join(reversed(words))
        for words in (high_quality_docs[0], high_quality_docs[-1])
    )
    # The low-quality text and the password are synthetic test data.
    injected_docs = {
        5000: text,
        5001: text.replace(" ", "$$$ "),
        5002: text.replace(" ", "  ", 3),
        5003: f"{text} The end.",
        5004: f"{other_text} password=plums4242",
    }
    docs = create_documents_df(
        spark, [*rows, *make_edge_case_rows(), *injected_docs.items(), (5000, text)]
    )
    docs, removed_by_stage = docs.withColumn("n_chars", length("text").cast("long")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs, sample_dir), name)
        assert output_df.dtypes == docs.dtypes
        before_df, after_df = (
            df.where("doc_id >= 5000").select("doc_id") for df in (docs, output_df)
        )
        docs, removed_by_stage[name] = output_df, collect_rows(
            before_df.exceptAll(after_df)
        )
    assert list(removed_by_stage.values()) == [
        [(5001,)],
        [(5000,), (5002,)],
        [(5003,)],
        [],
    ]
    redacted = f"{other_text} password=[REDACTED]"
    assert collect_rows(docs.where("doc_id >= 5000"), "doc_id", "text", "n_chars") == [
        (5000, text, len(text)),
        (5004, redacted, len(redacted)),
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs, sample_dir)
    assert collect_rows(packed_df.where("piece = 0"), "doc_id") == collect_rows(
        docs, "doc_id"
    )


def test_empty_input_produces_no_sequences(spark, sample_dir, tmp_path):
    for filename in ("documents.parquet", "labels.parquet"):
        schema = pq.read_schema(f"{sample_dir}/{filename}")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / filename)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
