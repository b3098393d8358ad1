"""Data skew tests: a hot key must not be concentrated in one task, even with broadcast joins and AQE disabled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from furrow.llm import substring_dedup
from furrow.llm.exact_dedup import DigestIndex
from furrow.llm.frames import join_salted
from furrow.llm.simhash_dedup import link_similar_fingerprints
from furrow.session import overriding
from tests.llm.corpora import to_multiset

ROWS = 30_000


@pytest.fixture
def unaided(spark, as_if_huge):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
    }
    with overriding(spark, settings):
        yield spark


def hot_key():
    """Return a skewed key column that is zero for half of all rows."""
    return F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)


def largest_task_share(df):
    partition_sizes = to_multiset(df.select(F.spark_partition_id()).collect())
    return max(partition_sizes.values()) / partition_sizes.total()


def measure_max_shuffle_rows(df):
    """Execute the plan and return the number of rows written by its largest shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = [0]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return max(counts)


@pytest.mark.parametrize("rows", [0, 7, ROWS])
def test_salted_join_matches_regular_join(unaided, rows):
    facts = unaided.range(rows).withColumn("key", F.nullif(hot_key(), F.lit(3)))
    lookup = unaided.range(1200).select(
        F.nullif(F.col("id") % 900, F.lit(5)).alias("key"), F.col("id").alias("value")
    )
    assert to_multiset(join_salted(facts, lookup, ["key"]).collect()) == to_multiset(
        facts.join(lookup, "key").collect()
    )


def test_links_for_common_passage_are_spread_across_partitions(unaided):
    position_cols = (
        F.col("id").alias("doc_id"),
        F.lit(0).alias("first"),
        F.lit(9).alias("last"),
    )
    links = substring_dedup._link_to_first_window(
        unaided.range(ROWS).select(hot_key().alias("signature"), *position_cols)
    )
    assert largest_task_share(links) < 0.2


def test_candidates_for_hot_source_are_spread_across_partitions(unaided):
    documents = unaided.range(1000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 60).alias("text")
    )
    candidate_cols = (
        F.col("id").alias("doc_id"),
        hot_key().alias("source_id"),
        F.array(F.lit(0).cast("long")).alias("blocks"),
    )
    candidates = unaided.range(ROWS).select(*candidate_cols)
    joined_df = substring_dedup._with_source_shingles(
        candidates, documents, substring_dedup.DEFAULT_SEARCH_CONFIG
    )
    assert largest_task_share(joined_df) < 0.2


def test_duplicates_are_aggregated_before_shuffle(unaided):
    documents = unaided.range(ROWS).select(
        F.col("id").alias("doc_id"), hot_key().cast("string").alias("text")
    )
    index = DigestIndex.of(documents.coalesce(4))
    groups = index._classes(index.hit_keys())
    assert 0 < measure_max_shuffle_rows(groups) <= 4 * 501
    assert groups.agg(F.count("*"), F.max("group_size")).first() == (501, ROWS // 2)


def test_shuffle_rows_per_distinct_fingerprint_are_bounded(unaided):
    fingerprints = unaided.range(ROWS).select(
        F.xxhash64(hot_key()).alias("fingerprint")
    )
    assert (
        0
        < measure_max_shuffle_rows(link_similar_fingerprints(fingerprints))
        <= 30 * 501
    )
