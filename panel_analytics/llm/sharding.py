"""Placing linked documents in the same shard while all shards hold equally many rows.

Documents are linked by sharing a group, by default an equal text. Balanced
label propagation: every row starts in the shard its hash gives. In each round a
group votes for the shard that most of its rows are in, with ties drawn anew,
and its other rows ask to move there. A shard grants requests up to its quota,
counting the rows that leave it in the same round; if more rows ask, it grants a
share of the groups, picked by hash, and always the smallest request that fits
in its free room. Rounds go on until nobody asks or nothing moves. A group that
moves is whole from then on, so they end. Then the rows a shard holds above its
exact quota fill the shards below theirs, rows without a group first, so row
counts differ by one at most. A group that would fill more than half a shard is
dealt out in pieces of that size.

Everything is DataFrame work on narrow rows. Votes are counted before they are
shuffled, and places within a shard come from the counts of small hashed bins,
so neither a group nor a shard meets in one task. Only counts by shard reach
the driver.

Null texts count as empty ones, which form a group like any other text. Rows
that share a doc_id are placed one by one. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import accumulate, count
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from panel_analytics.llm.tables import read_corpus, stored

SHARDS = 40
PIECES = 2
BINS = 4096


def _share(*columns: str | int) -> Column:
    """A number from 0 to 1 (not reached) that depends on the given columns only."""
    cols = [F.lit(c) if isinstance(c, int) else F.col(c) for c in columns]
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _by_shard(values: list, shard: str) -> Column:
    """The entry of ``values`` for the shard in column ``shard``."""
    return F.element_at(F.array(*map(F.lit, values)), F.col(shard) + 1)


def _counts(rows: DataFrame, shard: str, shards: int, weight: str = "1") -> list[int]:
    found = rows.groupBy(shard).agg(F.sum(F.expr(weight)).alias("n")).collect()
    held = {row[shard]: row["n"] for row in found}
    return [held.get(s, 0) for s in range(shards)]


def _granted(moves: dict[tuple[int, int], int], room: list[float]) -> list[float]:
    """The share of the rows asking for each shard that fits in it, if others leave by the same shares."""
    asked, wishes = np.zeros(len(room)), np.zeros((len(room), len(room)))
    for (shard, target), n in moves.items():
        wishes[shard, target] = n
        asked[target] += n
    shares, before = np.ones(len(room)), None
    while before is None or np.abs(shares - before).max() > 1e-3:  # shares only fall, so this ends
        before = shares
        shares = np.clip((np.array(room) + wishes @ shares) / np.maximum(asked, 1), 0, shares)
    return shares.tolist()


def propagate(members: DataFrame, quota: float, shards: int) -> DataFrame:
    """Moves the rows of each ``piece`` towards one ``shard``, of which each takes ``quota`` of them.

    ``members`` has the columns ``row``, ``piece`` and ``shard``; they come back
    with the shards reached.
    """
    left = None
    for turn in count():
        votes = members.groupBy("piece", "shard").agg(F.count("*").alias("votes"))
        wanted = votes.groupBy("piece").agg(
            F.max_by("shard", F.struct("votes", F.xxhash64("piece", "shard", F.lit(turn)))).alias("wanted"),
            (F.sum("votes") - F.max("votes")).alias("moving"),
        )
        requests = votes.join(wanted, "piece").groupBy("shard", "wanted").agg(
            F.sum("votes").alias("n"), F.min(F.struct("moving", "piece")).alias("least")
        )
        moves, room, least = {}, [quota] * shards, [(inf, None)] * shards
        for shard, target, n, smallest in requests.collect():  # at most one row for each pair of shards
            room[shard] -= n
            if shard != target:
                moves[shard, target] = n
                least[target] = min(least[target], tuple(smallest))
        asked = sum(moves.values())
        if asked in (0, left):
            break
        left = asked
        fitting = [piece if moving <= r else None for (moving, piece), r in zip(least, room)]
        goes = (_share("piece", turn) < _by_shard(_granted(moves, room), "wanted")) | F.coalesce(
            F.col("piece") == _by_shard(fitting, "wanted").cast("long"), F.lit(False)
        )
        members = stored(
            members.join(wanted, "piece").select(
                "row", "piece", F.when(goes, F.col("wanted")).otherwise(F.col("shard")).alias("shard")
            ),
            "shard-round",
        )
    return members


def numbered(rows: DataFrame, within: list[str], order: str, number: str) -> DataFrame:
    """Numbers rows from 0, without gaps, by ``order``, a hash from 0 to 1 (not reached).

    Only the rows of one of ``BINS`` bins are sorted together; a bin starts at
    the count of the rows in the bins before it.
    """
    rows = rows.withColumn("bin", F.floor(F.col(order) * BINS).cast("int"))
    counts = rows.groupBy(*within, "bin").agg(F.count("*").alias("in_bin"))
    before = W.partitionBy(*within).orderBy("bin").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select(*within, "bin", F.coalesce(F.sum("in_bin").over(before), F.lit(0)).alias("start"))
    at = F.row_number().over(W.partitionBy(*within, "bin").orderBy(order, "row"))
    return (
        rows.withColumn("at", at)
        .join(starts, [*within, "bin"])
        .withColumn(number, F.col("start") + F.col("at") - 1)
        .drop("bin", "at", "start")
    )


def shard_documents(
    documents: DataFrame, shards: int = SHARDS, group: Column | None = None
) -> DataFrame:
    """Gives every row a ``shard`` and a gapless ``slot`` in it, in random order.

    Returns ``doc_id``, ``size`` (bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot``. Rows with the same non-null ``group`` are kept
    together as far as equal row counts allow.
    """
    return _placed(documents, shards, group, F.monotonically_increasing_id()).drop("row")


def deal_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with all their columns, and the ``shard`` and ``slot`` of every row.

    Columns of these names are replaced.
    """
    whole = stored(
        documents.select(F.struct(*documents.columns).alias("document"), F.monotonically_increasing_id().alias("row")),
        "numbered-documents",
    )
    placed = _placed(whole.select("document.doc_id", "document.text", "row"), shards, None, F.col("row"))
    kept = [F.col("document").getField(c).alias(c) for c in documents.columns if c not in ("shard", "slot")]
    return whole.join(placed.select("row", "shard", "slot"), "row").select(*kept, "shard", "slot")


def _placed(documents: DataFrame, shards: int, group: Column | None, number: Column) -> DataFrame:
    """The digest, shard and slot of every row, with its ``number`` as ``row``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            (F.xxhash64(text, F.crc32(text)) if group is None else group).alias("group"),
            number.alias("row"),
        ),
        "shard-rows",
    )
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    grouped = rows.where("group is not null").groupBy("group").agg(F.count("*").alias("rows"))
    pieces = F.ceil(F.col("rows") / F.lit(max(1.0, total / shards / PIECES)))
    members = stored(
        rows.join(grouped.where("rows > 1"), "group").select(
            "row",
            F.xxhash64("group", F.floor(_share("row") * pieces)).alias("piece"),
            F.floor(_share("row", 1) * shards).cast("int").alias("shard"),
        ),
        "shard-members",
    )
    reached = propagate(members, total / shards, shards)

    # Pieces come first in a shard's order, spread over bins by their rows, and single rows last.
    labelled = stored(
        rows.join(reached.withColumnRenamed("shard", "reached"), "row", "left").select(
            *rows.columns,
            F.coalesce("reached", F.floor(_share("row", 1) * shards).cast("int")).alias("label"),
            F.when(F.col("piece").isNull(), 0.5 + _share("row", 2) / 2)
            .otherwise(F.floor(_share("piece") * 64) / 128 + _share("piece", "row") / 128)
            .alias("order"),
        ),
        "shard-labels",
    )
    held = _counts(labelled, "label", shards)
    placed = numbered(labelled, ["label"], "order", "place")
    stays = F.col("place") < _by_shard(quotas, "label")
    result = ["row", "doc_id", "size", "text_crc32", "shard"]
    if all(h <= q for h, q in zip(held, quotas)):
        dealt = placed.withColumnRenamed("label", "shard").select(*result)
    else:
        placed = stored(placed, "shard-places")
        upto = list(accumulate(max(0, q - h) for h, q in zip(held, quotas)))
        target = F.size(F.filter(F.array(*map(F.lit, upto)), lambda end: end <= F.col("nth")))
        moved = numbered(placed.where(~stays).withColumn("mixed", _share("row", 3)), [], "mixed", "nth")
        dealt = (
            placed.where(stays)
            .withColumnRenamed("label", "shard")
            .select(*result)
            .unionByName(moved.withColumn("shard", target).select(*result))
        )
    # Groups were placed first; a shard is read in another order.
    dealt = stored(dealt.withColumn("mixed", _share("row", 4)), "dealt-rows")
    return numbered(dealt, ["shard"], "mixed", "slot").select(*result, "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents over 40 shards of equal row counts, equal texts together."""
    return shard_documents(read_corpus(spark, base_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
