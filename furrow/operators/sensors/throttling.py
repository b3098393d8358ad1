"""Per-sensor throttling: suppress events for a cooldown period after each emitted event.

Whether an event is emitted depends on all earlier events, so it cannot be expressed as a window
function. Most sensors have few enough events for a sequential scan; the rest are throttled using joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.numbers import floor_div
from furrow.operators.joins import join_lookup
from furrow.operators.sequences import Sequences
from furrow.session import materialize

# Maximum number of event times per sensor to collect into one row (about 250 kB) for a sequential scan.
MAX_WALKED_EVENTS = 4096

_EVENT_KEY = ["sensor_id", "time"]


def throttle(events: DataFrame, cooldown: int) -> DataFrame:
    """Emit each sensor's first event, then the first one at least `cooldown` later, and so on.

    `events` must have one row per `sensor_id` and `time`, with a count in its `events` column, and is
    read more than once. The result has the same columns; its counts include the suppressed events.
    """
    sensor_flags = events.groupBy("sensor_id").agg(
        (F.count("*") > MAX_WALKED_EVENTS).alias("_is_large")
    )
    large_sensors = materialize(sensor_flags.filter("_is_large"))
    if large_sensors.isEmpty():
        return _throttle_by_scan(events, cooldown)
    flagged_events = join_lookup(events, large_sensors, ["sensor_id"], "left")
    scan_result = _throttle_by_scan(
        flagged_events.filter(F.isnull("_is_large")), cooldown
    )
    return scan_result.unionByName(
        _throttle_by_joins(
            flagged_events.filter("_is_large").drop("_is_large"), cooldown
        )
    )


def _throttle_by_scan(events: DataFrame, cooldown: int) -> DataFrame:
    """Throttle by scanning each sensor's events (at most MAX_WALKED_EVENTS) in time blocks of length `cooldown`.

    At most one event per block is emitted. `_passed` holds the time of the last emitted event before
    the first block and after each block.
    """

    def append_last_emitted(acc: Column, block: Column) -> Column:
        last_emitted = F.element_at(acc, -1)
        eligible_times = F.filter(
            block["_events"]["time"],
            lambda time: last_emitted.isNull() | (time >= last_emitted + cooldown),
        )
        return F.concat(
            acc, F.array(F.coalesce(F.array_min(eligible_times), last_emitted))
        )

    blocks_with_state = F.arrays_zip(
        F.col("_blocks._events").alias("_events"),
        F.col("_passed").alias("_before"),
        F.slice("_passed", 2, F.size("_blocks")).alias("_after"),
    )
    emitted_at = F.when(F.col("time") >= F.col("_after"), F.col("_after")).otherwise(
        F.col("_before")
    )
    return (
        events.groupBy("sensor_id", floor_div(F.col("time"), cooldown).alias("_block"))
        .agg(F.collect_list(F.struct("time", "events")).alias("_events"))
        .groupBy("sensor_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("_block", "_events"))).alias("_blocks")
        )
        .withColumn(
            "_passed",
            F.aggregate(
                "_blocks", F.array(F.lit(None).cast("long")), append_last_emitted
            ),
        )
        .select("sensor_id", F.inline(blocks_with_state))
        .select("sensor_id", "_before", "_after", F.inline("_events"))
        .groupBy("sensor_id", emitted_at.alias("time"))
        .agg(F.sum("events").alias("events"))
    )


def _link_to_next_eligible_event(events: DataFrame, cooldown: int) -> DataFrame:
    """Link each event to `_to`, the time of the first event at least `cooldown` later; drop events that have none."""
    event_time = F.col("time")
    targets = events.select(
        *_EVENT_KEY, (-event_time).alias("_backwards"), F.lit(False).alias("_is_probe")
    )
    probes = events.select(
        *_EVENT_KEY,
        (-event_time - cooldown).alias("_backwards"),
        F.lit(True).alias("_is_probe"),
    )
    newest_first = Sequences.of(
        targets.unionByName(probes), ["sensor_id"], ["_backwards", "_is_probe"]
    )
    with_next_event = newest_first.running_min(
        "_to", F.when(~F.col("_is_probe"), event_time)
    ).rows
    return with_next_event.filter(F.col("_is_probe") & F.isnotnull("_to")).select(
        *_EVENT_KEY, "_to"
    )


def _merge_blocks(links: DataFrame, origin: int, length: int) -> DataFrame:
    """Merge adjacent blocks of size `length` in pairs and return the links between them, halving the link count."""

    def block_index(column: str, block_size: int) -> Column:
        return floor_div(F.col(column) - origin, block_size)

    # A link from an earlier block can enter the second half of a merged block only at that half's first event.
    entry_links = links.filter(
        (block_index("time", length) % 2 == 0) | F.col("_opens_block")
    )
    exits_block = block_index("_to", 2 * length) > block_index("time", 2 * length)
    exit_links = (
        links.filter(exits_block)
        .select(*_EVENT_KEY, "_to")
        .toDF("sensor_id", "_to", "_beyond")
    )
    extended_links = join_lookup(
        entry_links.filter(~exits_block), exit_links, ["sensor_id", "_to"]
    ).withColumn("_to", F.col("_beyond"))
    # Without rebalancing, every level would have twice the partitions for half the rows.
    return (
        entry_links.filter(exits_block)
        .unionByName(extended_links.drop("_beyond"))
        .hint("rebalance")
    )


def _find_emitted_events(events: DataFrame, cooldown: int) -> DataFrame:
    """Return the events reachable by following links from each sensor's first event, using pointer jumping.

    Time is divided into blocks of length `cooldown`, which are merged pairwise until one remains. Each
    level links a block's possible entry events to the entry events they lead to in later blocks.
    Traversing the levels in reverse then reconstructs the full path, from the longest jumps to the shortest.
    """
    (origin,) = events.agg(F.min("time")).first()
    first_event_per_block = events.groupBy(
        "sensor_id", floor_div(F.col("time") - origin, cooldown)
    ).agg(F.min("time").alias("time"))
    first_events = materialize(
        first_event_per_block.select(*_EVENT_KEY, F.lit(True).alias("_opens_block"))
    )

    levels = []
    links = materialize(
        join_lookup(
            _link_to_next_eligible_event(events, cooldown),
            first_events,
            _EVENT_KEY,
            "left",
        )
    )
    while not links.isEmpty():
        block_size = cooldown * 2 ** len(levels)
        levels.append(links)
        links = materialize(_merge_blocks(links, origin, block_size))

    emitted = first_events.groupBy("sensor_id").agg(F.min("time").alias("time"))
    link_endpoints = F.explode(F.array_compact(F.array("time", "_to"))).alias("time")
    for links in reversed(levels):
        emitted = (
            emitted.join(links, _EVENT_KEY, "left")
            .select("sensor_id", link_endpoints)
            .distinct()
        )
    return emitted


def _throttle_by_joins(events: DataFrame, cooldown: int) -> DataFrame:
    """Throttle using joins, so that no single task processes all of a sensor's events.

    Suppressed events count toward the emitted event that started their cooldown period.
    """
    event_time = F.col("time")
    emitted_at = F.col("_passed_at")
    block_index = floor_div(event_time, cooldown)
    # A cooldown period overlaps up to two blocks, and a block overlaps at most two cooldown periods.
    cooldown_periods = _find_emitted_events(events, cooldown).select(
        "sensor_id",
        event_time.alias("_passed_at"),
        F.explode(F.array(block_index, block_index + 1)).alias("_block"),
    )
    return (
        join_lookup(
            events.withColumn("_block", block_index),
            materialize(cooldown_periods),
            ["sensor_id", "_block"],
        )
        .filter((event_time >= emitted_at) & (event_time < emitted_at + cooldown))
        .groupBy("sensor_id", emitted_at.alias("time"))
        .agg(F.sum("events").alias("events"))
    )
