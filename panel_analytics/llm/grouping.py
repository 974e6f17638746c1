"""Grouping similar things found through a shared index, without comparing all pairs.

An operator writes index entries for its things (``node``, a 64-bit name): keys
that similar ones are sure to share. Entries travel packed by bucket. Where
several nodes have one key they meet. ``spare`` says how many of a node's keys in
a band may go without losing a link, so nodes that share no more than that are
left out. The others are compared, first with one other of the meeting, then
only as long as they are in different groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from panel_analytics.llm.components import components
from panel_analytics.llm.tables import each_group, stored
from panel_analytics.llm.words import range_hashes

#: Rounds that compare each node with one other, before all that are left are compared.
STAR_ROUNDS = 2
LONER_ROUNDS = 2
#: Nodes of a meeting up to which all its pairs are compared, so at most half as many for each node.
SMALL = 8
MOST_PARTITIONS = 10_000
BUCKET_ENTRIES = 1_000_000
COLUMNS = {"keys": np.uint32, "nodes": np.uint64, "bands": np.uint8, "spares": np.uint8}
PACKED = "bucket int, keys binary, nodes binary, bands binary, spares binary"


def packed_entries(
    keys: np.ndarray, nodes: np.ndarray, bands: np.ndarray, spares: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Index entries as one row for each bucket."""
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((nodes, bucket))
    used, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first[1:], len(order))
    values = [v[order].astype(t) for v, t in zip((keys, nodes, bands, spares), COLUMNS.values())]
    return pa.RecordBatch.from_arrays(
        [pa.array(used)] + [pa.array([v[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()) for v in values],
        ["bucket", *COLUMNS],
    )


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries that several sets have, each distinct list of sets once in a bucket."""
    for table in each_group(batches, "bucket"):
        values = {c: np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in COLUMNS.items()}
        keys = values["keys"]
        order = np.lexsort((values["nodes"], keys))
        keys, nodes = keys[order], values["nodes"][order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        order, keys, nodes = order[fresh], keys[fresh], nodes[fresh]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        ends = np.append(starts[1:], len(keys))
        several = ends - starts > 1
        starts, ends = starts[several], ends[several]
        if not len(starts):
            continue
        bands, spares = values["bands"][order], values["spares"][order]
        meeting = range_hashes(nodes, starts, ends) + bands[starts]
        meeting, chosen, times = np.unique(meeting, return_index=True, return_counts=True)
        sizes = (ends - starts)[chosen]
        at = np.repeat(starts[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(meeting, sizes).view(np.int64)),
                pa.array(nodes[at].view(np.int64)),
                pa.array(np.repeat(times, sizes)),
                pa.array(bands[at].astype(np.int32)),
                pa.array(spares[at].astype(np.int32)),
            ],
            ["meeting", "node", "times", "band", "spare"],
        )


def _without_loners(meetings: DataFrame) -> DataFrame:
    """Drops nodes whose shared keys are so few that they have no similar node.

    A node that can spare all the keys it shares would have to share another one
    with a similar node. Others may then be alone at a meeting, so this is repeated.
    """
    own = Window.partitionBy("node", "band")
    for _ in range(LONER_ROUNDS):
        shared = meetings.withColumn("shared", F.sum("times").over(own)).withColumn("most", F.max("spare").over(own))
        left = shared.where("shared > most").drop("shared", "most")
        several = left.groupBy("meeting").agg(F.min("node").alias("low"), F.max("node").alias("high"))
        several = several.where("low != high").select("meeting")
        meetings = stored(left.join(several, "meeting"), "shared-index-entries")
    return meetings


def shared_entries(packed: DataFrame, buckets: int) -> DataFrame:
    """The packed index entries that several nodes have.

    Nodes with one list of fellow sharers share a ``meeting``; ``times`` counts its keys.
    """
    partitions = min(buckets, MOST_PARTITIONS)
    found = (
        packed.repartitionById(partitions, (F.col("bucket") % partitions).cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(_meetings, "meeting long, node long, times long, band int, spare int")
    )
    found = stored(found, "shared-index-entries")
    if not found.where("spare > 0").isEmpty():
        found = _without_loners(found)
    return stored(
        found.groupBy("meeting", "node").agg(F.sum("times").alias("times")),
        "meetings",
    )


def early_features(features: DataFrame, must_follow: Column) -> DataFrame:
    """The features by which each node meets all that are similar to it.

    ``features`` has ``node``, ``feature`` (each once in a node) and the ``size`` of the
    node. Ordered from rare to common, the first feature that two similar nodes share
    comes early in both, as all before it are differences. ``after`` counts the
    features of the node from there on, and ``must_follow`` says how many there are at
    least if it is early enough. Nodes with no early feature are similar to none.
    """
    shared = features.withColumn("nodes", F.count("*").over(Window.partitionBy("feature"))).where("nodes > 1")
    common_first = Window.partitionBy("node").orderBy(F.desc("nodes"), "feature")
    ranked = shared.withColumn("after", F.row_number().over(common_first))
    return ranked.where(F.col("after") >= must_follow).select("feature", "node", "size", "after")


def pairs_by_features(members: DataFrame, early: DataFrame, possible: Column) -> DataFrame:
    """The pairs of different groups that share an early feature.

    ``possible`` compares ``size_a``, ``after_a``, ``size_b`` and ``after_b``.
    """
    grouped = early.join(members.select("node", "component").distinct(), "node")
    one, two = (
        grouped.select("feature", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "size", "after")))
        for side in "ab"
    )
    return (
        one.join(two, "feature")
        .where((F.col("component_a") < F.col("component_b")) & possible)
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    )


def _all_pairs(members: DataFrame) -> DataFrame:
    """All pairs of nodes that meet and are in different groups."""
    one, two = (
        members.select("meeting", F.col("node").alias(c), F.col("component").alias(f"component_{c}")) for c in "ab"
    )
    return one.join(two, "meeting").where("component_a < component_b").select("a", "b")


def group_similar(
    members: DataFrame,
    similar: Callable[[DataFrame], DataFrame],
    candidates: Callable[[DataFrame], DataFrame],
    small: int = SMALL,
) -> DataFrame:
    """``node`` and ``component`` of the nodes that ``similar`` links to others they meet.

    ``similar`` returns those of the pairs ``a``, ``b`` that are similar. A few
    rounds compare each node with one other of its meeting, at first with the one
    that has most in common with all, which most others are edited copies of. Then all
    pairs of meetings of up to ``small`` nodes that may still join two groups are
    compared. For larger ones ``candidates`` lists such pairs. It is given those of their ``members`` that
    meet nodes of other groups, with their ``component``.
    """
    met = stored(members.groupBy("meeting").agg(F.count("*").alias("size")), "meeting-sizes")
    common = members.join(met, "meeting").groupBy("node").agg(F.sum(F.col("times") * F.col("size")).alias("common"))
    members = stored(members.join(common, "node").select("meeting", "node", "common"), "ranked-meetings")
    links = groups = None
    for turn in range(STAR_ROUNDS + 1):
        current = members.withColumn("component", F.col("node"))
        if groups is not None:
            current = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        current = stored(current, "meeting-groups")
        order = F.xxhash64("component", F.lit(turn)) if turn else -F.col("common")
        open_meetings = (
            current.groupBy("meeting")
            .agg(
                F.min("component").alias("low"),
                F.max("component").alias("high"),
                F.min_by(F.struct("node", "component"), F.struct(order, "node")).alias("lead"),
            )
            .where("low != high")
            .select("meeting", "lead")
        )
        left = current.join(open_meetings, "meeting")
        if turn < STAR_ROUNDS:
            # With the one that it meets most often.
            others = left.where("component != lead.component").groupBy(F.col("lead.node").alias("a"), F.col("node").alias("b"))
            often = F.max_by("a", F.struct("meetings", "a")).alias("a")
            pairs = others.agg(F.count("*").alias("meetings")).groupBy("b").agg(often)
        else:
            left = stored(left.drop("lead"), "open-meetings")
            few = met.where(F.col("size") <= small).select("meeting")
            large = left.join(few, "meeting", "left_anti")
            pairs = _all_pairs(left.join(few, "meeting"))
            if not large.isEmpty():
                pairs = pairs.unionByName(candidates(large))
        found = stored(similar(pairs.distinct()), "similar-pairs")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            groups = components(links)
    return members.select("node", F.col("node").alias("component")).limit(0) if groups is None else groups
