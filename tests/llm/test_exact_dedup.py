from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import exact_dedup
from furrow.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from furrow.llm.kernels.cuckoo import INITIAL_BUCKETS, CuckooFilter
from furrow.llm.queries import EXACT_COPY_GROUPS_SQL, exact_copy_groups, read_table
from tests.llm.corpora import (
    CORPORA,
    assert_retained_documents,
    to_multiset,
    get_corpus,
    make_documents_df,
    id_sort_key,
)


def find_duplicate_groups_with_sql(documents):
    connection = duckdb.connect()
    connection.register("documents", documents.select("doc_id", "text").toArrow())
    return to_multiset(connection.sql(EXACT_COPY_GROUPS_SQL).fetchall())


def test_exact_copy_groups_match_reference_sql(spark, typical):
    result = exact_copy_groups(spark, typical)
    assert [sql_type for _, sql_type in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
        "string",
    ]
    assert to_multiset(result.collect()) == find_duplicate_groups_with_sql(
        read_table(spark, typical, "documents")
    )


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", CORPORA)
def test_groups_duplicates_and_retains_highest_id(spark, typical, name):
    texts = get_corpus(name, typical)
    documents = make_documents_df(spark, texts)
    assert to_multiset(
        DigestIndex.of(documents).copy_groups().collect()
    ) == find_duplicate_groups_with_sql(documents)
    expected_by_text = {
        text or "": (doc_id, text)
        for doc_id, text in sorted(texts, key=lambda row: id_sort_key(row[0]))
    }
    assert_retained_documents(
        drop_exact_duplicates(documents), list(expected_by_text.values())
    )


def test_large_duplicate_group_is_spread_across_partitions(spark, as_if_huge):
    documents = make_documents_df(
        spark, [(n, "hot" if n % 2 else f"text {n % 500}") for n in range(3000)]
    )
    groups = DigestIndex.of(documents).copy_groups()
    assert to_multiset(groups.collect()) == find_duplicate_groups_with_sql(documents)
    partition_ids = [
        row.task
        for row in groups.withColumn("task", F.spark_partition_id()).collect()
        if row.keep_id == 2999
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_key_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEY_HEX_DIGITS", 1)
    documents = make_documents_df(
        spark, [(n, "hot" if n % 3 == 0 else f"text {n % 100}") for n in range(600)]
    )
    assert to_multiset(
        DigestIndex.of(documents).copy_groups().collect()
    ) == find_duplicate_groups_with_sql(documents)


def test_saved_index_supports_inserts_and_deletes(spark, tmp_path):
    DigestIndex.of(
        make_documents_df(spark, [(1, "a"), (2, "a"), (3, "b"), (4, "c")])
    ).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    index = index.delete(
        spark.createDataFrame([(2,), (3,), (99,), (None,)], "doc_id long")
    )
    assert sum(len(row["keys"]) for row in index.filters.collect()) == 2
    new_documents = make_documents_df(
        spark, [(10, "a"), (11, "b"), (12, "c"), (13, "d")]
    )
    assert to_multiset(index.find_copies(new_documents).collect()) == to_multiset(
        [(10, 1), (12, 4)]
    )
    groups = index.insert(new_documents).copy_groups().select("doc_id", "keep_id")
    assert dict(groups.collect()) == {1: 10, 4: 12, 10: 10, 11: 11, 12: 12, 13: 13}


def test_cuckoo_filter_resizes_and_has_no_false_negatives():
    inserted, absent = np.random.default_rng(0).permutation(400_000).reshape(2, -1)
    cuckoo = CuckooFilter()
    hits = cuckoo.admit(np.concatenate((inserted, inserted[:100])))
    assert (
        len(cuckoo.buckets) > INITIAL_BUCKETS
        and len(inserted) > 0.35 * cuckoo.buckets.size
    )
    assert set(inserted[:100]) < set(hits) and len(hits) < 200
    assert cuckoo.contains(inserted).all() and cuckoo.contains(absent).mean() < 0.001

    cuckoo.delete(np.concatenate((inserted[::2], absent)))
    restored = CuckooFilter(cuckoo.buckets.tobytes())
    assert (
        restored.contains(inserted[1::2]).all()
        and restored.contains(inserted[::2]).mean() < 0.001
    )
    assert np.count_nonzero(cuckoo.buckets) == len(cuckoo.keys) == len(inserted) // 2
