"""Sinks: snapshots, typed tables, appends, drops and views.

A snapshot is written to storage and read back, so it stays fixed when its
source changes and cuts the lineage of everything built on it; ``cache()`` is
not a snapshot because evicted blocks are recomputed from the source. A view
is the opposite: it is re-planned from its SQL text on every read.

Written tables never delete earlier output. Every write goes to a new
``run=<time>-<id>`` folder under the table's path, and readers take the newest
run that finished (it has a ``_SUCCESS`` marker), so a rerun replaces what
readers see without removing files an earlier run made.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RUN = "run"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, p = _hadoop_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def new_run_path(path: str) -> str:
    """A new run folder under ``path``; names sort by creation time."""
    return f"{path.rstrip('/')}/{RUN}={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, path: str) -> str | None:
    """The newest finished run folder under ``path``, or None."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    runs = sorted(
        st.getPath().toString()
        for st in fs.listStatus(p)
        if st.getPath().getName().startswith(f"{RUN}=")
        and is_complete(spark, st.getPath().toString())
    )
    return runs[-1] if runs else None


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest finished run of the table at ``path``."""
    run = latest_run(spark, path)
    if run is None:
        raise FileNotFoundError(f"no finished run under {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(run)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as a new run of the table at ``path`` and reads that run back.

    Readers of ``path`` (:func:`read_current`) see this run from now on; earlier
    runs stay on storage untouched.
    """
    run = new_run_path(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(run)
    reader = df.sparkSession.read
    if not partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(run)


def materialize(df: DataFrame, name: str, path: str) -> DataFrame:
    """Snapshots a query into a session table: written to ``path``, read back, registered as ``name``.

    The schema comes from the query, as with ``SELECT … INTO``. Running it again
    with the same ``path`` writes a new run, which replaces the snapshot.
    """
    snap = write_table(df, path)
    snap.createOrReplaceTempView(name)
    return snap


def create_table(
    spark: SparkSession, name: str, columns_ddl: str, path: str, fmt: str = "parquet"
) -> None:
    """Creates an empty table with declared column types, stored at ``path``.

    ``path`` should be a new folder: dropping a table with a location keeps its
    files, so re-creating it on an old folder would bring the old rows back.
    """
    spark.sql(
        f"CREATE TABLE {_quote(name)} ({columns_ddl}) USING {fmt} LOCATION '{path}'"
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drops the temporary view and the catalog table or view of that name, as far as they exist."""
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {_quote(name)}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Casts ``df``'s columns, by position, to the names and types of ``schema``."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"{len(df.columns)} columns do not fit a table of {len(schema.fields)} columns"
        )
    return df.select(
        *[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
    )


def append(df: DataFrame, name: str) -> None:
    """Appends ``df``'s rows to table ``name``, matching columns by position after casting."""
    target = df.sparkSession.table(name).schema
    conform(df, target).write.insertInto(name, overwrite=False)


def publish_files(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Publishes the Parquet files at ``path`` as a view that lists them again on every read."""
    return publish_view(spark, name, f"SELECT * FROM parquet.`{path.replace('`', '``')}`")


def publish_view(
    spark: SparkSession, name: str, query: str | DataFrame, persistent: bool = False
) -> DataFrame:
    """Publishes ``query`` under ``name`` and returns the view.

    SQL text becomes a view that is resolved again on every read, so it follows
    later changes to the tables it names. A DataFrame is registered as is. A
    ``persistent`` view stays in the catalog for other sessions; it takes SQL text
    over catalog tables.
    """
    if isinstance(query, DataFrame):
        if persistent:
            raise ValueError("a persistent view needs SQL text")
        query.createOrReplaceTempView(name)
    else:
        kind = "VIEW" if persistent else "TEMPORARY VIEW"
        spark.sql(f"CREATE OR REPLACE {kind} {_quote(name)} AS {query}")
    return spark.table(name)
