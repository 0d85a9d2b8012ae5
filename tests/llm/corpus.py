"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from panelmend.statements import load_statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words ",
    "  leading and trailing\n\n",
    "Ünïcode Wörter 漢字かな交じり文 🙂🙂 a b  c 　 d \x85e",
    "it's we'll \x00nul <|endoftext|> <s> ▁mark ▁▁ 12345",
    "x" * 5000,
    "a" + " " * 37 + "b" + " " * 15 + "c" + " " * 16,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *[
        "row",
        "key",
        "shard",
        "block",
        "partition",
        "page",
        "slot",
        "group",
        "tokens",
        "doc",
    ],
    *[
        "features",
        "score",
        "findings",
        "ids",
        "digest",
        "listed",
        "kept",
        "component_id",
        "node",
    ],
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "or",
    "pli",
    "nö",
    "est",
    "ba",
]


def prose(seed, words=60):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    tokens = [
        (
            rng.choice(["the", "of", "a", "and"])
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, words, 11)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def make_edge_case_rows():
    """Return rows with edge-case and very long texts, a duplicate, an ID with two texts, and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000), *map(prose, range(2, 12))])
    )
    return [*rows, rows[-1], (rows[-2][0], prose(50)), (None, prose(51)), (None, None)]


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from ``rows``, adding columns that collide with the operators' internal ones."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return add_conflicting_columns(
        create_df(spark, rows, schema).repartition(partitions)
    )


def create_df(spark, rows, schema):
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def add_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def run_statement_on_table(name, table, data_dir):
    """Run the SQL statement ``name`` in DuckDB against one table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(load_statement(name)).to_arrow_table()


def in_order(rows):
    """Sort tuples with nulls first, matching ``tests.helpers.collect_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
