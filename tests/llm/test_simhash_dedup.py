from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from furrow.llm import components, simhash_dedup
from furrow.llm.components import connected_components
from furrow.llm.simhash_dedup import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from furrow.session import overriding
from tests.llm.corpora import (
    CORPORA,
    assert_retained_documents,
    to_multiset,
    get_corpus,
    make_documents_df,
    id_sort_key,
    find_connected_components,
    split_words,
)


def simhash(text):
    words = split_words(text)
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    digests = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(digests & np.uint64(1 << bit)) > len(digests)
    )


def brute_force_components(fingerprints, max_distance):
    fingerprints = set(fingerprints)
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def expected_groups(texts):
    fingerprints = [simhash(text) for _, text in texts]
    roots = brute_force_components(fingerprints, 4)
    groups = {}
    for document, fingerprint in zip(texts, fingerprints):
        groups.setdefault(roots[fingerprint], []).append((*document, fingerprint))
    return groups.values()


def assert_groups(spark, texts):
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min((row[0] for row in group if row[0] is not None), default=None),
        )
        for group in expected_groups(texts)
        for doc_id, _, fingerprint in group
    ]
    assert to_multiset(
        find_near_duplicate_groups(make_documents_df(spark, texts)).collect()
    ) == to_multiset(expected)


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", CORPORA)
def test_groups_match_brute_force(spark, typical, name):
    assert_groups(spark, get_corpus(name, typical))


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", CORPORA)
def test_keeps_one_row_per_group_without_broadcast_joins(
    spark, typical, as_if_huge, name
):
    texts = get_corpus(name, typical)
    expected = [
        min(group, key=lambda row: id_sort_key(row[0]))[:2]
        for group in expected_groups(texts)
    ]
    assert_retained_documents(
        drop_near_duplicates(make_documents_df(spark, texts)), expected
    )


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(simhash_dedup, "RESIDENTS_PER_PART", 8)


@pytest.mark.side_by_side("distance")
@pytest.mark.parametrize("distance", range(8))
def test_components_match_brute_force_with_dense_cluster(spark, small_parts, distance):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(500)]
    fingerprints = centres + [
        flip_random_bits(centre, distance + n % 2) for n, centre in enumerate(centres)
    ]
    fingerprints = [
        value - 2**63
        for value in fingerprints
        + [flip_random_bits(centres[0], rng.randint(0, 4)) for _ in range(500)]
    ]
    edges_df = link_similar_fingerprints(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        distance,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == brute_force_components(fingerprints, distance)


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )


def test_links_pairs_within_two_low_bits_or_one_high_bit_across_arrow_batches(spark):
    rng = random.Random(0)
    low_bits, high_bits = range(32), range(32, 64)
    bit_flips = [
        (*bits, *rng.sample(high_bits, 2))
        for count in range(3)
        for bits in combinations(low_bits, count)
    ]
    bit_flips += [
        (*bits, *rng.sample(low_bits, 3))
        for count in range(2)
        for bits in combinations(high_bits, count)
    ]
    pairs = [
        (rng.getrandbits(64), sum(1 << bit for bit in bits)) for bits in bit_flips * 4
    ]
    pairs = {
        frozenset((value - 2**63, (value ^ mask) - 2**63)) for value, mask in pairs
    }
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        edges = link_similar_fingerprints(
            create_fingerprints_df(spark, [value for pair in pairs for value in pair])
        ).collect()
    assert set(map(frozenset, edges)) == pairs


@pytest.mark.side_by_side("prints")
@pytest.mark.parametrize(
    "prints",
    [[], [None], [None, 0, 0, 3, -1, -1, -(2**63), 2**63 - 1, 2**32 - 1, None]],
)
def test_handles_null_duplicate_and_boundary_fingerprints(spark, prints):
    non_null_fingerprints = [value for value in prints if value is not None]
    edges = link_similar_fingerprints(create_fingerprints_df(spark, prints)).collect()
    assert find_connected_components(
        non_null_fingerprints, edges
    ) == brute_force_components(non_null_fingerprints, 4)


def test_splits_skewed_bucket_when_fingerprints_share_low_bits(
    spark, small_parts, as_if_huge
):
    fingerprints = [
        high_bits << 32 | 12345
        for high_bits in random.Random(0).sample(range(2**26), 1000)
    ]
    bucket_sizes_df = (
        simhash_dedup._build_candidate_buckets(
            create_fingerprints_df(spark, fingerprints), [2, 1]
        )
        .groupBy("meeting")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 350
    edges = link_similar_fingerprints(
        create_fingerprints_df(spark, fingerprints)
    ).collect()
    assert find_connected_components(fingerprints, edges) == brute_force_components(
        fingerprints, 4
    )


def test_partition_count_scales_with_fingerprint_count(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "FINGERPRINTS_PER_TASK", 100)
    fingerprints_df = spark.range(2000).select(F.xxhash64("id").alias("fingerprint"))
    assert link_similar_fingerprints(fingerprints_df).rdd.getNumPartitions() >= 20


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "MAX_HELD_LINKS", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(0).sample(range(-300, 300), 600)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(1000, 1200)),
        (7000, 7000),
    ]
    edges += [(2000, n) for n in range(2001, 2300)] + [
        (3999, n) for n in range(3000, 3300)
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        session.createDataFrame(edges, "x long, y long").repartition(4)
    )
    assert to_multiset(components_df.collect()) == to_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
