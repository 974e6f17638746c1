"""Keep a cleaned-lines table current by merging batches of raw lines into it.

The table is a series of committed segments: each merge cleans its batch and
writes only those rows as a new segment, so the cost of a merge follows the
batch, not the table. Reading keeps, for every duplicate key, the first row in
the cleaning order across all segments, which is the row cleaning would keep
over all batches so far; an earlier copy arriving in a later batch therefore
replaces the kept row. ``compact`` folds the committed segments into a
snapshot so reads stay proportional to the table plus recent segments.

A small ledger records which batch produced which segment. A ledger entry is
written only after its segment is complete, so it is the commit point: after a
stop, batches already in the ledger are skipped, and a segment left by the
stopped run is ignored (never deleted); the batch goes to a new segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panel_analytics.operators import keep_first_of_few
from panel_analytics.plans.retail import DUPLICATE_KEY, KEEP_ORDER, LINE_COLUMNS, clean_lines
from panel_analytics.schemas import INVOICE_LINES
from panel_analytics.sources.sinks import is_complete
from panel_analytics.sources.versioned import latest_snapshot, write_batch

_FIELDS = {f.name: f for f in INVOICE_LINES.fields}
SEGMENT_SCHEMA = T.StructType([_FIELDS[c] for c in LINE_COLUMNS])


LEDGER_SCHEMA = "batch_id string, segment long"


def _keep_first(rows: DataFrame) -> DataFrame:
    return keep_first_of_few(rows.select(*LINE_COLUMNS), DUPLICATE_KEY, KEEP_ORDER)


class CleanLinesTable:
    """A cleaned invoice-lines table at ``folder`` that absorbs raw batches by key."""

    def __init__(self, spark: SparkSession, folder: str, compact_every: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.segments = f"{self.folder}/segments"
        self.compact_every = compact_every

    def _ledger_path(self, segment: int) -> str:
        # One entry per segment; segment numbers are never reused.
        return f"{self.folder}/ledger/entry-{segment}"

    def ledger(self) -> DataFrame:
        """Merged batches: (batch_id, segment), one row per batch."""
        try:
            # With a declared schema, an entry that a stopped merge left without rows reads as empty.
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.folder}/ledger/*")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def _committed(self) -> dict[str, int]:
        # The ledger has one small row per merged batch; a batch recorded twice by
        # concurrent runs keeps its first segment.
        out: dict[str, int] = {}
        for r in self.ledger().collect():
            out[r.batch_id] = min(out.get(r.batch_id, r.segment), r.segment)
        return out

    def _segment_path(self, segment: int) -> str:
        return f"{self.segments}/batch_id={segment}"

    def _used_segments(self) -> list[int]:
        """Segment numbers with a folder on storage, committed or left by a stopped run."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.segments)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(path)]
        return [int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")]

    def _rows(self, upto: int) -> DataFrame:
        """Rows of the committed segments up to ``upto``, from the newest snapshot onwards."""
        committed = sorted(n for n in self._committed().values() if n <= upto)
        snap = latest_snapshot(self.spark, self.segments, before=upto + 1)
        parts = []
        if snap is not None and snap in committed:
            parts.append(self.spark.read.schema(SEGMENT_SCHEMA).parquet(
                f"{self.segments}.snapshots/upto={snap}"))
            committed = [n for n in committed if n > snap]
        if committed:
            parts.append(self.spark.read.schema(SEGMENT_SCHEMA).parquet(
                *[self._segment_path(n) for n in committed]))
        rows = self.spark.createDataFrame([], SEGMENT_SCHEMA)
        for part in parts:
            rows = rows.unionByName(part)
        return rows

    def current(self) -> DataFrame:
        """The table as of the last committed merge: the eight line columns plus dup_value."""
        last = max(self._committed().values(), default=0)
        return keep_first_of_few(
            self._rows(last).select(*LINE_COLUMNS), DUPLICATE_KEY, KEEP_ORDER, rank_col="dup_value"
        )

    def merge(self, batch_id: str, raw_lines: DataFrame) -> bool:
        """Merges one batch of raw lines; returns False when it was merged before.

        The batch goes to a segment number never used before, so a segment left
        by a stopped run is neither reused nor deleted; readers only see
        segments recorded in the ledger.
        """
        committed = self._committed()
        if batch_id in committed:
            return False
        segment = max([*committed.values(), *self._used_segments()], default=0) + 1
        clean = clean_lines(raw_lines, keep_first_of_few).select(*LINE_COLUMNS)
        write_batch(clean, self.segments, segment)
        entry = self.spark.createDataFrame([(batch_id, segment)], LEDGER_SCHEMA)
        entry.write.mode("errorifexists").parquet(self._ledger_path(segment))
        if self.compact_every and (len(committed) + 1) % self.compact_every == 0:
            self.compact(segment)
        return True

    def compact(self, upto: int | None = None) -> int | None:
        """Folds the committed segments up to ``upto`` (default: the last) into a snapshot."""
        if upto is None:
            upto = max(self._committed().values(), default=0)
        if not upto:
            return None
        target = f"{self.segments}.snapshots/upto={upto}"
        if not is_complete(self.spark, target):
            _keep_first(self._rows(upto)).write.mode("errorifexists").parquet(target)
        return upto

    def merge_all(self, batches: list[tuple[str, DataFrame]]) -> DataFrame:
        for batch_id, lines in batches:
            self.merge(batch_id, lines)
        return self.current()
