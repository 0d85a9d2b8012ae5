import re
from collections import defaultdict
from hashlib import sha256

import pytest

from panelmend.llm import queries
from panelmend.llm.exact_dedup import (
    Bucket,
    HashIndex,
    drop_exact_duplicates,
    build_directory,
)
from tests.helpers import assert_tables_equal, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    in_order,
    make_edge_case_rows,
    prose,
    run_statement_on_table,
)

# A third of these rows share the same text, in two whitespace variants.
ROWS = [
    *make_edge_case_rows(),
    *[(doc_id, prose(doc_id % 150)) for doc_id in range(100, 300)],
    *[
        (doc_id, prose(7).replace(" ", ["\t \n", "\r"][doc_id % 2]))
        for doc_id in range(400, 520)
    ],
    *[(600, "ONE"), (601, "one "), (602, "one "), (None, "one"), (None, prose(51))],
]


def collapse_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def reference_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[collapse_whitespace(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


def test_directory_doubling_splits_only_overfull_buckets():
    left, middle = Bucket(0, 1, 4), Bucket(0b10, 2, 5)
    assert build_directory([1, 1, 1, 1, 2, 3, 4, 90], capacity=5) == [
        *[left] * 4,
        *[middle] * 2,
        Bucket(0b110, 3, 4),
        Bucket(0b111, 3, 90),
    ]
    assert build_directory([1, 1, 1, 1], capacity=5) == [Bucket(0, 0, 4)]


@pytest.mark.parametrize("key_bits", [63, 3])
def test_dedup_is_byte_exact_despite_hash_collisions_and_page_overflow(
    spark, tmp_path, key_bits
):
    index_dir = str(tmp_path / "index")
    HashIndex.build(
        create_documents_df(spark, ROWS),
        index_dir,
        page_bytes=20_000,
        key_bits=key_bits,
    )
    index = HashIndex.open(spark, index_dir)
    assert collect_rows(index.verdicts()) == in_order(reference_dedup(ROWS))
    duplicates_df = spark.read.parquet(f"{index_dir}/pages").where(
        "doc_id BETWEEN 400 AND 519"
    )
    assert max(collect_rows(duplicates_df.groupBy("page").count(), "count")) < (60,)
    probes_df = create_documents_df(
        spark, [(1, prose(7).replace(" ", "  ")), (2, "unseen"), (3, None)]
    )
    assert collect_rows(index.look_up(probes_df)) == [(1, 17), (3, 0)]


def test_lookup_scans_only_pages_of_matching_bucket(spark, capsys):
    rows = [(doc_id, prose(doc_id)) for doc_id in range(200)]
    index = HashIndex.build(create_documents_df(spark, rows), page_bytes=10_000)
    result_df = index.look_up(create_documents_df(spark, [(900, prose(5))]))
    result_df.explain("formatted")
    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "(overflows," in line
    ]
    assert pushed_filters and all("EqualTo(page," in line for line in pushed_filters)
    assert collect_rows(result_df) == [(900, 5)]
    assert index.look_up(create_documents_df(spark, [])).collect() == []


def test_keeps_exactly_one_row_per_text(spark):
    docs = create_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    expected = [(row[0], row[4]) for row in reference_dedup(ROWS) if row[3]]
    rows = collect_rows(deduplicated_df, "doc_id", "text")
    assert deduplicated_df.columns == docs.columns and set(rows) <= set(ROWS)
    digests = [
        (doc_id, sha256(collapse_whitespace(text).encode()).hexdigest())
        for doc_id, text in rows
    ]
    assert in_order(digests) == in_order(expected)


def test_empty_input_produces_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_statement_on_table("exact_duplicates", "documents", sample_dir)
    assert_tables_equal(queries.exact_duplicates(spark, sample_dir), expected)
