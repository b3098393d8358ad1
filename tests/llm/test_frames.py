from __future__ import annotations

from furrow.llm import frames
from furrow.llm.frames import checkpoint_and_compact


def test_checkpoint_and_compact_partitions_by_size_and_releases_cache(
    spark, monkeypatch
):
    df = spark.range(10_000, numPartitions=100)
    assert checkpoint_and_compact(df).rdd.getNumPartitions() == 1
    monkeypatch.setattr(frames, "MAX_FILE_BYTES", 10_000)
    compacted_df = checkpoint_and_compact(df)
    assert 30 <= compacted_df.rdd.getNumPartitions() <= 50
    assert sorted(row.id for row in compacted_df.collect()) == list(range(10_000))
    assert not df.select("*").storageLevel.useMemory
