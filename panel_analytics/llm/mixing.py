"""Repeating documents so that sources reach target weights, in one global random order.

A source's rate is the mean number of times each of its documents should appear:
its target share of the output over its share of the input. Each document draws
its count from the Poisson distribution with that mean, by inverting it at a
number from 0 to 1 that a hash of seed, doc_id and text gives; a rerun draws the
same counts. Documents are then repeated and put in an order that a hash gives
to each copy, over all partitions.

Rows with a null source form a source of their own; null texts weigh no bytes
but are drawn like others. Equal rows draw equal counts. Documents drawn zero
times are left out, which is how a rate below one thins a source. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panel_analytics.llm.tables import read_corpus, small_side, stored

TEMPERATURE = 0.5
SEED = 17
#: Rates above this are drawn as the sum of several smaller ones, which keeps the table of chances short.
LARGEST_DRAW = 32.0
SALTS = 64
PARTITION_BYTES = 64 << 20


def source_rates(
    documents: DataFrame,
    weights: dict[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    size: float = 1.0,
) -> DataFrame:
    """``source``, its ``bytes`` and ``rate``.

    ``weights`` gives the target share of each source, in any unit; sources it
    leaves out get none. Without it, targets follow the sources' bytes to the
    power ``temperature``. ``size`` is the size of the output over the input's.
    """
    sources = documents.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("double") + 1).alias("bytes")
    )
    if weights is None:
        target = F.pow("bytes", F.lit(temperature))
    else:
        target = F.lit(0.0)
        for source, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(source)), float(weight)).otherwise(target)
    sources = stored(sources.withColumn("target", target), "source-sizes")
    total = sources.agg(F.sum("bytes"), F.sum("target")).first()
    if not total[1]:
        return sources.select("source", "bytes", F.lit(0.0).alias("rate"))
    return sources.select(
        "source", "bytes", (F.col("target") / total[1] * (size * total[0]) / F.col("bytes")).alias("rate")
    )


def _chances(rate: Column) -> Column:
    """The chances that a Poisson count with mean ``rate`` is at most 0, 1, 2, ..."""
    upto = F.ceil(rate + 12 * F.sqrt(rate) + 12).cast("int")
    state = lambda last, sums: F.named_struct(F.lit("last"), last, F.lit("sums"), sums)

    def next_count(so_far: Column, k: Column) -> Column:
        chance = so_far["last"] * rate / k
        return state(chance, F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + chance)))

    grown = F.aggregate(
        F.sequence(F.lit(1), upto), state(F.exp(-rate), F.array(F.exp(-rate))), next_count
    )
    return grown["sums"]


def _draw(*key: Column) -> Column:
    """A number between 0 and 1, both excluded, that depends on ``key`` only."""
    return (F.pmod(F.xxhash64(*key), F.lit(1 << 50)) + 0.5) / F.lit(float(1 << 50))


def mix_sources(
    documents: DataFrame,
    weights: dict[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    size: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """The rows of ``documents``, each as often as its source's rate makes it appear, shuffled."""
    rates = stored(source_rates(documents, weights, temperature, size), "source-rates")
    one = F.col("rate") / F.greatest(F.ceil(F.col("rate") / LARGEST_DRAW), F.lit(1))
    chances = stored(
        rates.select(
            F.col("source").alias("mixed_source"),
            F.greatest(F.ceil(F.col("rate") / LARGEST_DRAW), F.lit(1)).cast("int").alias("draws"),
            _chances(one).alias("chances"),
            F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("mixed_salt"),
        ),
        "source-chances",
    )
    key = F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed))
    keyed = documents.select(
        F.struct(*documents.columns).alias("document"),
        F.col("source").alias("mixed_source"),
        key.alias("key"),
        F.pmod(key, F.lit(SALTS)).cast("int").alias("mixed_salt"),
    )
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda total, draw: total
        + F.size(F.filter("chances", lambda chance: chance < _draw(F.col("key"), draw))),
    )
    same = keyed["mixed_source"].eqNullSafe(chances["mixed_source"]) & (
        keyed["mixed_salt"] == chances["mixed_salt"]
    )
    copies = keyed.join(small_side(chances, 20_000), same).select("document", "key", count.alias("copies"))
    placed = copies.select(
        "document", "key", F.posexplode(F.array_repeat(F.lit(True), F.col("copies"))).alias("copy", "drawn")
    )
    total = rates.agg(F.sum(F.col("bytes") * F.col("rate"))).first()[0] or 0.0
    partitions = int(total // PARTITION_BYTES) + 1
    return (
        placed.withColumn("place", _draw(F.col("key"), F.col("copy"), F.lit("place")))
        .repartitionById(partitions, F.floor(F.col("place") * partitions).cast("int"))
        .sortWithinPartitions("place")
        .select("document.*")
    )


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents with each source's share moved towards an even one, in training order."""
    return mix_sources(read_corpus(spark, base_dir, "documents"))
