"""Exact top-k search by inner product with ball trees over vectors and queries.

Vectors are dealt to cells by their nearest centre, picked from a bounded sample,
and cells to blocks of ``BLOCK`` vectors at most. Every block, of vectors or
of queries, is indexed by a ball tree: a node's points lie within its radius
of its centre, their mean, and it has ``CHILDREN`` children at most. For a node of queries with centre q and radius r, and one of vectors with x
and s, no score exceeds q.x + |q|s + |x|r + rs; the pair is skipped when that is
below the worst kth score of the node's queries.

Queries first search the block of their own cell, which yields kth scores to
skip most other blocks with where the data has structure. Without any, all
blocks are searched, one pair of blocks at a time. No row is left out: pruning
only skips pairs that can't change the result.

Rows whose vector is null, empty or holds null or non-finite components take no
part, nor do rows without an id or vectors of another length than most. A query
is compared with every row but its own; repeated rows count one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from panel_analytics.llm.tables import read_corpus, stored

TOP = 20
BLOCK = 4096
LEAF = 256
CHILDREN = 8
CENTRE_SAMPLE = 4096
MOST_CENTRES = 256
#: Bounds are raised by this share of their size, so rounding never prunes a tie.
ROUNDING = 1e-9


def _spread_centres(points: np.ndarray, count: int, radius: float = 0.0) -> np.ndarray:
    """Up to ``count`` points, each the farthest from those before, until all are within ``radius``."""
    chosen = [0]
    far = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < count and far.max() > radius:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return np.array(chosen)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class BallTree:
    """Points in tree order; node i spans ``first[i]:last[i]`` and has ``children[i]``."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.first, self.last, self.centre, self.radius, self.children = [], [], [], [], []
        self._grow(points, 0, len(points))
        self.points = points[self.order]
        self.norm = np.linalg.norm(self.centre, axis=1)

    def _grow(self, points: np.ndarray, first: int, last: int) -> int:
        own = points[self.order[first:last]]
        centre = own.mean(axis=0)
        node = len(self.first)
        radius = float(np.linalg.norm(own - centre, axis=1).max())
        for values, value in ((self.first, first), (self.last, last), (self.centre, centre), (self.radius, radius)):
            values.append(value)
        self.children.append([])
        if last - first > LEAF and radius > 0:
            part = _nearest(own, own[_spread_centres(own, CHILDREN, radius / 2)])
            self.order[first:last] = self.order[first:last][np.argsort(part, kind="stable")]
            sizes = np.bincount(part)
            edges = first + np.concatenate([[0], np.cumsum(sizes[sizes > 0])])
            if len(edges) > 2:
                self.children[node] = [self._grow(points, a, b) for a, b in zip(edges[:-1], edges[1:])]
        return node


def search_pair(
    queries: np.ndarray, query_rows: np.ndarray, worst: np.ndarray, vectors: np.ndarray, rows: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of queries and vectors that may be in the result, their scores, and each query's kth score."""
    if not len(vectors):
        none = np.zeros(0, int)
        return none, none, np.zeros(0), worst
    asked, given = BallTree(queries), BallTree(vectors)
    worst = worst[asked.order].copy()
    query_rows, rows = query_rows[asked.order], rows[given.order]
    found = []
    pairs = [(0, 0)]
    while pairs:
        q, x = pairs.pop()
        a, b = slice(asked.first[q], asked.last[q]), slice(given.first[x], given.last[x])
        r, s = asked.radius[q], given.radius[x]
        middle = float(asked.centre[q] @ given.centre[x])
        reach = asked.norm[q] * s + given.norm[x] * r + r * s
        if middle + reach + ROUNDING * (abs(middle) + reach + 1) < worst[a].min():
            continue
        if asked.children[q] and (r >= s or not given.children[x]):
            pairs += [(child, x) for child in asked.children[q]]
        elif given.children[x]:
            near = sorted(given.children[x], key=lambda c: float(asked.centre[q] @ given.centre[c]))
            pairs += [(q, child) for child in near]  # the most promising is taken first
        else:
            scores = asked.points[a] @ given.points[b].T
            scores[query_rows[a][:, None] == rows[b]] = -np.inf
            if scores.shape[1] >= top:
                worst[a] = np.maximum(worst[a], np.partition(scores, -top, axis=1)[:, -top])
            one, two = np.nonzero((scores >= worst[a][:, None]) & (scores > -np.inf))
            found.append((one + asked.first[q], two + given.first[x], scores[one, two]))
    one, two, scores = (np.concatenate(p) for p in zip(*found)) if found else (np.zeros(0, int),) * 3
    kept = scores >= worst[one]
    kth = np.empty_like(worst)
    kth[asked.order] = worst
    return asked.order[one[kept]], given.order[two[kept]], scores[kept], kth


def _doubles(column: pa.Array, count: int) -> np.ndarray:
    return np.asarray(column.flatten() if isinstance(column, pa.ListArray) else column, np.float64).reshape(count, -1)


def _dealt(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = _nearest(_doubles(batch.column("vector"), batch.num_rows), centres)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cells.astype(np.int32))], [*batch.schema.names, "cell"]
                )

    return run


def _pack(table: pa.Table) -> pa.Table:
    """One row for a block: its vectors, row numbers and ids as bytes, in the order of row numbers."""
    table = table.sort_by("row").combine_chunks()
    values = np.asarray(table.column("vector").combine_chunks().flatten(), np.float64)
    return pa.table(
        {
            "cell": table.column("cell").slice(0, 1),
            "block": table.column("block").slice(0, 1),
            "vectors": pa.array([values.tobytes()], pa.binary()),
            "rows": pa.array([table.column("row").to_numpy().tobytes()], pa.binary()),
            "ids": pa.array([table.column("vec_id").to_numpy().tobytes()], pa.binary()),
        }
    )


def _parts(dealt: DataFrame) -> list[int]:
    """How many blocks each cell is dealt into."""
    sizes = {r["cell"]: r["n"] for r in dealt.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    return [-(-sizes.get(cell, 0) // BLOCK) for cell in range(max(sizes, default=0) + 1)]


def _blocks(dealt: DataFrame, parts: list[int], name: str) -> DataFrame:
    """Packs the rows of each cell into its blocks."""
    part = F.element_at(F.array(*map(F.lit, parts)), F.col("cell") + 1)
    return stored(
        dealt.withColumn("block", F.pmod(F.hash("row"), part).cast("int"))
        .groupBy("cell", "block")
        .applyInArrow(_pack, "cell int, block int, vectors binary, rows binary, ids binary"),
        name,
    )


HIT = "query_row long, query_id long, vec_id long, score long"


def _search(top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {n: c[i].as_py() or b"" for n, c in zip(batch.schema.names, batch.columns)}
                ints = {n: np.frombuffer(pair[n], np.int64) for n in ("rows", "ids", "query_rows", "query_ids")}
                queries = np.frombuffer(pair["queries"]).reshape(len(ints["query_rows"]), -1)
                vectors = np.frombuffer(pair["vectors"]).reshape(-1, queries.shape[1])
                worst = np.frombuffer(pair["worst"]) if pair["worst"] else np.full(len(queries), -np.inf)
                q, x, scores, kth = search_pair(queries, ints["query_rows"], worst, vectors, ints["rows"], top)
                hits = pa.StructArray.from_arrays(
                    [pa.array(v) for v in (ints["query_rows"][q], ints["query_ids"][q], ints["ids"][x], scores.astype(np.int64))],
                    ["query_row", "query_id", "vec_id", "score"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("query_cell").slice(i, 1),
                        batch.column("query_block").slice(i, 1),
                        pa.array([kth.tobytes()], pa.binary()),
                        pa.ListArray.from_arrays(pa.array([0, len(hits)], pa.int32()), hits),
                    ],
                    ["query_cell", "query_block", "worst", "hits"],
                )

    return run


def top_k(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` rows of largest inner product for every row for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole doubles. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & whole)
    rows = stored(
        usable.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            "vector",
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        ),
        "vectors",
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    result = "query_id long, rank int, vec_id long, score long"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == usual)
    count = rows.count()
    sample = rows.orderBy(F.xxhash64("row")).limit(CENTRE_SAMPLE).select("vector").toPandas()["vector"]
    points = np.stack(sample.to_list())
    centres = points[_spread_centres(points, min(MOST_CENTRES, -(-count // BLOCK)))]
    dealt = stored(
        rows.mapInArrow(_dealt(centres), "row long, vec_id long, vector array<double>, is_query boolean, cell int"),
        "vector-cells",
    )
    parts = _parts(dealt)
    blocks = _blocks(dealt, parts, "vector-blocks")
    asked = dealt.where("is_query")
    queries = _blocks(asked, _parts(asked), "query-blocks").select(
        F.col("cell").alias("query_cell"),
        F.col("block").alias("query_block"),
        F.col("vectors").alias("queries"),
        F.col("rows").alias("query_rows"),
        F.col("ids").alias("query_ids"),
    )
    output = f"query_cell int, query_block int, worst binary, hits array<struct<{HIT.replace(' ', ':').replace(',:', ', ')}>>"
    home = (F.col("query_cell") == F.col("cell")) & (F.col("block") == 0)
    first = stored(
        queries.withColumn("worst", F.lit(None).cast("binary"))
        .join(blocks.where("block = 0"), home, "left")
        .mapInArrow(_search(top), output),
        "first-hits",
    )
    # Every block of queries visits every other block of vectors.
    in_cell = F.element_at(F.array(*map(F.lit, parts)), F.col("cell") + 1)
    rest = (
        queries.join(first.drop("hits"), ["query_cell", "query_block"])
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(len(parts) - 1))).alias("cell"))
        .where(in_cell > 0)
        .select("*", F.explode(F.sequence(F.lit(0), in_cell - 1)).alias("block"))
        .where(~home)
        .join(blocks, ["cell", "block"])
        .mapInArrow(_search(top), output)
    )
    hits = first.select("hits").unionByName(rest.select("hits")).selectExpr("inline(hits)")
    rank = F.row_number().over(W.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others of largest inner product, on a grid of 1/64."""
    embeddings = read_corpus(spark, base_dir, "embeddings")
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return top_k(embeddings.where(finite).select("vec_id", grid.alias("vector")), F.col("vec_id") % 20 == 0)
