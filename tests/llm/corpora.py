"""Small synthetic test corpora, with simple helpers for reading and checking them."""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "identity",
    "root",
    "fingerprint",
    "score",
    "passages",
    "words",
    "block",
    "shard",
    "a.b",
)

CORPORA = ("odd", "typical", "empty")


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def random_text(seed: int, word_count: int) -> str:
    return " ".join(random_words(seed, word_count))


def make_edge_case_texts() -> list[Document]:
    """Return documents with nulls, blanks, very long texts and words, unusual characters, ties, and duplicate rows and IDs."""
    shared_passage = random_text(1, 70)
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c "),
        (3, "One"),
        (4, "one  TWO\tthree"),
        (5, "One two three"),
        (
            6,
            "ÉCOLE école İstanbul ΣΑΣ e\u0301 \u00a0 \u2003 \x1c \x85 nul\x00 \U0001f600 it's 1234 <|endoftext|>x",
        ),
        (7, f"  {random_text(2, 30)}\n{shared_passage} {random_text(3, 30)} "),
        (8, f"{random_text(4, 20)} {shared_passage.upper()}\n\n{random_text(5, 20)}"),
        (9, random_text(6, 150_000)),
        (10, "ab" * 3000),
        (11, "again " * 3000),
        (12, "again " * 2000),
        (13, random_text(7, 80)),
        (13, random_text(7, 80)),
        (14, random_text(8, 80)),
        (14, f"{shared_passage} {random_text(9, 60)}"),
        (None, random_text(7, 80)),
        (None, random_text(10, 60)),
        (None, None),
        (-(2**63), random_text(11, 60)),
        (2**63 - 1, random_text(11, 60)),
    ]


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_corpus(name: str, typical_dir: str) -> list[Document]:
    """Return the documents of the named corpus, one of `CORPORA`."""
    if name == "typical":
        return read_rows(typical_dir, "documents", "doc_id", "text")
    return make_edge_case_texts() if name == "odd" else []


def make_documents_df(spark: SparkSession, documents: list[Document]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with an extra column for each name in `CONFLICTING_COLUMNS`."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in documents], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null IDs first."""
    return doc_id is not None, doc_id or 0


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    return Counter(map(tuple, rows))


def assert_retained_documents(result: DataFrame, expected: list[Document]) -> None:
    """Assert that the result contains exactly the expected documents, with the extra columns unchanged."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_multiset(result.collect()) == to_multiset(
        (*document, *CONFLICTING_COLUMNS) for document in expected
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
