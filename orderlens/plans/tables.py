"""Result tables under a root folder, committed whole.

A table ``<root>/<name>`` holds one data folder per write and a small manifest
(``<root>/<name>/_manifest``, JSON lines) with one row per committed write.
A write first lets Spark's committer finish its data folder, and only then
appends the manifest row that makes it visible.  Readers go through
:func:`read_table`, which reads the latest overwrite and the appends after it,
so they see the old table or the new one and never a partial write.  Writes
count in the order in which they commit, whenever they started.  A data
folder left by a stopped job has no manifest row and is never read.  Append-only
streams use Spark's file sink instead, whose own log plays the same part.

Spark's own reader and writer do all I/O, so the same code runs on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("options", T.StringType()),
    T.StructField("schema", T.StringType()),
])

RUN_SCHEMA = "started string, run string, mode string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _manifest(spark: SparkSession, root: str, name: str) -> list:
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{table_path(root, name)}/_manifest").collect()
    except AnalysisException:
        return []
    return sorted((r for r in rows if r.version), key=lambda r: r.version)


def _live(entries: list) -> list:
    last_overwrite = max((i for i, r in enumerate(entries) if r.mode == "overwrite"), default=0)
    return entries[last_overwrite:]


def is_committed(spark: SparkSession, root: str, name: str, tag: str | None = None) -> bool:
    """True when at least one write of the table (with this ``tag``, if given) has committed."""
    return any(tag is None or r.tag == tag for r in _manifest(spark, root, name))


def stage_version(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  options: dict | None = None) -> tuple[str, int]:
    """Write ``df`` as a new, not yet visible data folder of table ``name``.

    Returns the folder and the number of rows in it, counted while they are written.
    Until :func:`commit_version` records it, no reader sees it.  ``options``
    go to the writer unchanged (compression, row-group size, ...).
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    path = f"{table_path(root, name)}/v-{version}"
    rows = Observation()
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.format(fmt).options(**(options or {})).mode("errorifexists").save(path)
    return path, rows.get.get("n", 0)


def commit_version(spark: SparkSession, root: str, name: str, path: str, n_rows: int, mode: str = "append",
                   fmt: str = "parquet", tag: str | None = None, options: dict | None = None,
                   schema: T.StructType | None = None) -> int:
    """Make a staged data folder visible: append one row to the table's manifest.

    The writer options and the schema are recorded so that text formats (CSV,
    JSON) read back with their header handling and column types.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    entry = [(version, mode, path, fmt, n_rows, time.strftime("%Y-%m-%dT%H:%M:%S"), tag,
              json.dumps(options or {}), schema.json() if schema is not None else None)]
    (spark.createDataFrame(entry, MANIFEST_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{table_path(root, name)}/_manifest"))
    return n_rows


def write_table(df: DataFrame, root: str, name: str, mode: str = "append", fmt: str = "parquet",
                tag: str | None = None, options: dict | None = None) -> int:
    """Write ``df`` as one committed version of table ``name``; return the rows written.

    ``mode="append"`` keeps the rows already there (and creates an absent table);
    ``mode="overwrite"`` replaces the table as a whole once the new data is
    committed.  A ``tag`` makes the write idempotent: if a write with the same
    tag has committed, nothing is written again (used for replayed micro-batches).
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    spark = df.sparkSession
    if tag is not None:
        done = [r for r in _manifest(spark, root, name) if r.tag == tag]
        if done:
            return done[-1].n_rows
    path, n_rows = stage_version(df, root, name, fmt, options)
    return commit_version(spark, root, name, path, n_rows, mode, fmt, tag, options, df.schema)


def write_tables(df: DataFrame, root: str, columns: dict[str, list[str]], mode: str = "append") -> None:
    """Write every row of ``df`` to the table that its column ``table`` names, in one pass over ``df``.

    ``columns`` lists the tables and the columns of each.  They share one data
    folder with a part for each table, and commit one after the other.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/_split/v-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    rows = Observation()
    counted = df.observe(rows, *[F.count_if(F.col("table") == name).alias(name) for name in columns])
    counted.write.partitionBy("table").mode("errorifexists").parquet(path)
    for name, kept in columns.items():
        part = df.select(*kept)
        n_rows = rows.get.get(name, 0)
        if n_rows:
            commit_version(spark, root, name, f"{path}/table={name}", n_rows, mode, schema=part.schema)
        else:
            write_table(spark.createDataFrame([], part.schema), root, name, mode)


def append_and_read(df: DataFrame, root: str, name: str) -> DataFrame:
    """Append ``df`` to table ``name`` and return the rows of this write, read back from it."""
    path, n_rows = stage_version(df, root, name)
    commit_version(df.sparkSession, root, name, path, n_rows, schema=df.schema)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def start_run(spark: SparkSession, root: str, mode: str) -> str:
    """Record the start of a run that writes several tables under ``root``; returns the id that tags its writes."""
    run = uuid.uuid4().hex
    (spark.createDataFrame([(f"{time.time_ns():020d}", run, mode)], RUN_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{root.rstrip('/')}/_runs"))
    return run


def last_run(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """Id and mode of the run that started last under ``root``."""
    try:
        row = spark.read.schema(RUN_SCHEMA).json(f"{root.rstrip('/')}/_runs").orderBy("started", ascending=False).first()
    except AnalysisException:
        return None
    return (row.run, row.mode) if row else None


def read_table(spark: SparkSession, root: str, name: str, versions: list | None = None) -> DataFrame:
    """The committed rows of table ``name``; raises ``FileNotFoundError`` if it has none.

    ``versions``, as :func:`live_versions` listed them, are read even if others have committed since.
    """
    live = _live(_manifest(spark, root, name)) if versions is None else versions
    if not live:
        raise FileNotFoundError(f"no committed table {name!r} under {root}")
    last = live[-1]
    reader = spark.read.format(last.format).options(**json.loads(last.options or "{}"))
    if last.schema:
        reader = reader.schema(T.StructType.fromJson(json.loads(last.schema)))
    return reader.load([r.path for r in live])


def read_stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows a streaming file sink has committed to table ``name`` (read through its own log)."""
    return spark.read.parquet(table_path(root, name))


def live_versions(spark: SparkSession, root: str, name: str) -> list:
    """Manifest rows of the versions a reader sees now: the last overwrite and the appends after it."""
    return _live(_manifest(spark, root, name))


def committed_rows(spark: SparkSession, root: str, name: str) -> int:
    """Row count of the committed table, from the manifest (no data scan)."""
    return sum(r.n_rows for r in _live(_manifest(spark, root, name)))
