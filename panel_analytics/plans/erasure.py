"""Stored customer tables from which customers can be erased for good.

Four tables are kept together: raw invoice lines, cleaned lines, the
customer-period table and the retention matrix. Erasing a customer changes more
than their own rows: a line of someone else that was dropped as a copy of an
erased line comes back, and cohorts shrink.

An erasure rewrites only the files of lines that hold one of the customers, and
then deletes those it replaced. Lines stay where they are stored: only lines with
copies can come back, so only they are shuffled and compared. The customer-period
table and the matrix are small and made again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panel_analytics.operators import (
    filter_of,
    filter_of_repeated,
    keep_first,
    keep_first_of_few,
    split_by_filter,
)
from panel_analytics.plans import cohorts, retail
from panel_analytics.plans.retail import DUPLICATE_KEY, KEEP_ORDER, LINE_COLUMNS
from panel_analytics.schemas import INVOICE_LINES
from panel_analytics.sources.sinks import _hadoop_path

#: Files, at least, that a long table of lines is split into; a file is the unit that an erasure rewrites.
PARTS = 64
GENERATION = "generation"
LINES, CLEAN = "invoice_lines", "clean_lines"
MEMBERSHIP, MATRIX = "cohort_membership", "retention_matrix"
REPEATED = "repeated_keys"
#: Most customers of one erasure that are broadcast.
BROADCAST_CUSTOMERS = 1 << 21


class CustomerTables:
    """Stores the four tables in a new folder under ``folder``, which only this object writes.

    :meth:`erase` deletes replaced files, so DataFrames read before it can't be
    used after it; ask :meth:`table` again. If a run dies during an erasure,
    its folder may still hold customers and has to be removed as a whole.
    """

    def __init__(self, lines: DataFrame, folder: str, parts: int = PARTS):
        self._spark = lines.sparkSession
        self._root = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
        self._rows_per_file = -(-lines.count() // parts) or 1
        self._generation = 0
        self._schemas: dict[str, T.StructType] = {}
        stored = self._store(LINES, lines.select(*INVOICE_LINES.fieldNames()))
        # Erasures leave fewer copies, never more, so this filter serves them too.
        self._repeated = self._store(
            REPEATED, filter_of_repeated(retail.valid_lines(stored), DUPLICATE_KEY)
        )
        self._store(CLEAN, retail.clean_lines(stored, self._keep))
        self._summarise()

    def _keep(self, rows: DataFrame, keys: list[str], order: list[str], rank_col: str) -> DataFrame:
        return keep_first_of_few(rows, keys, order, rank_col, self._repeated)

    def table(self, name: str) -> DataFrame:
        """The current rows of one of the four tables."""
        return self._read(name).select(*self._schemas[name].fieldNames())

    def erase(self, customers: DataFrame) -> None:
        """Erases every ``customer_id`` of ``customers`` from all four tables and their files.

        Afterwards each table is what it would be had the raw lines never held
        these customers. Lines without a customer stay. Unknown, repeated and
        NULL ids change nothing.
        """
        ids = customers.select("customer_id").distinct()
        if ids.count() <= BROADCAST_CUSTOMERS:
            ids = F.broadcast(ids)
        replaced = {name: self._files_with(name, ids) for name in (LINES, CLEAN)}
        if not replaced[LINES]:
            return
        kept = self.table(LINES).join(ids, "customer_id", "left_anti").select(*LINE_COLUMNS)
        self._generation += 1
        held = self._read_files(LINES, replaced[LINES])
        self._store(LINES, held.join(ids, "customer_id", "left_anti").select(*held.columns))
        if replaced[CLEAN]:
            held = self._read_files(CLEAN, replaced[CLEAN])
            erased = held.join(ids, "customer_id", "left_semi")
            left = held.join(ids, "customer_id", "left_anti").select(*held.columns)
            self._store(CLEAN, left.unionByName(self._come_back(erased, kept)))
        for name, files in replaced.items():
            for file in files:
                self._remove(file)
        self._summarise()
        for name in (MEMBERSHIP, MATRIX):
            self._remove(self._folder(name, self._generation - 1))

    def _come_back(self, erased: DataFrame, kept: DataFrame) -> DataFrame:
        """Clean lines that take the place of ``erased`` ones: the first of the copies ``kept``."""
        gone, _ = split_by_filter(erased.select(*DUPLICATE_KEY), DUPLICATE_KEY, self._repeated)
        copies, _ = split_by_filter(retail.valid_lines(kept), DUPLICATE_KEY, self._repeated)
        copies, _ = split_by_filter(copies, DUPLICATE_KEY, filter_of(gone, DUPLICATE_KEY))
        gone = gone.select(*[F.col(c).alias(f"gone_{c}") for c in DUPLICATE_KEY])
        same: list[Column] = [F.col(c).eqNullSafe(F.col(f"gone_{c}")) for c in DUPLICATE_KEY]
        copies = copies.join(gone, same, "left_semi")
        return keep_first(copies, DUPLICATE_KEY, KEEP_ORDER, rank_col="dup_value")

    def _summarise(self) -> None:
        membership = self._store(MEMBERSHIP, cohorts.cohort_membership(self._read(CLEAN)))
        self._store(MATRIX, cohorts.retention_matrix(membership))

    def _folder(self, name: str, generation: int) -> str:
        return f"{self._root}/{name}/{GENERATION}={generation}"

    def _store(self, name: str, rows: DataFrame) -> DataFrame:
        """Writes ``rows`` as the current generation of a table and reads just these back."""
        self._schemas[name] = rows.schema
        folder = self._folder(name, self._generation)
        rows.write.option("maxRecordsPerFile", self._rows_per_file).parquet(folder)
        return self._spark.read.schema(self._schemas[name]).parquet(folder)

    def _read(self, name: str) -> DataFrame:
        """All that is left of every generation, which together are the table."""
        schema = T.StructType([*self._schemas[name].fields, T.StructField(GENERATION, T.IntegerType())])
        return self._spark.read.schema(schema).parquet(f"{self._root}/{name}")

    def _files_with(self, name: str, ids: DataFrame) -> list[str]:
        """Files of a table that hold one of the customers."""
        rows = self._read(name).select("customer_id", GENERATION, "_metadata.file_name")
        files = rows.join(ids, "customer_id", "left_semi").select(GENERATION, "file_name").distinct()
        return [f"{self._folder(name, f[GENERATION])}/{f['file_name']}" for f in files.collect()]

    def _read_files(self, name: str, files: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schemas[name]).parquet(*files)

    def _remove(self, path: str) -> None:
        files, folder = _hadoop_path(self._spark, path)
        files.delete(folder, True)
