"""Stored tables: where they live, how a stage is written and read back.

A stored table is a Parquet folder written by Spark's file committer.  The
committer leaves a ``_SUCCESS`` marker only once every task's output is in
place, so a reader that requires the marker never sees a half-written
stage: a job stopped mid-write simply recomputes that stage on restart.

The default location is the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session.  It is never a
machine-local temporary folder.
"""

from __future__ import annotations

import contextlib
import hashlib
import json
import pkgutil
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Folders that one task writes to at a time, and the rows it holds back for each.
OPEN_FILES, OPEN_FILE_BYTES = 128, 16 << 20


def store_root(spark: SparkSession, explicit: str | None = None) -> str:
    """The folder that holds stored tables.

    ``explicit`` wins; otherwise the session's ``spark.checkpoint.dir`` (as
    configured, or the parent of the folder ``setCheckpointDir`` created).
    """
    if explicit:
        return explicit.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if context is not None:
        conf = context.getConf().get("spark.checkpoint.dir", None)
        if conf:
            return conf.rstrip("/")
        current = context.getCheckpointDir()
        if current:
            return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "no shared folder for stored tables: pass a location or set spark.checkpoint.dir"
    )


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed table."""
    try:
        fs, hpath = _hadoop_path(spark, path.rstrip("/") + "/_SUCCESS")
    except Exception:
        return _readable(spark, path)
    return bool(fs.exists(hpath))


def _readable(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path.rstrip("/") + "/_SUCCESS").limit(1).collect()
        return True
    except Exception:
        return False


def write_table(df: DataFrame, path: str, partition_by: tuple | list = (),
                dynamic_partitions: bool = False, rebalance: bool = True) -> None:
    """Write ``df`` in full, replacing what the table held before.

    With ``dynamic_partitions`` only the partitions present in ``df`` are
    replaced; the others stay as stored.  A partitioned table is first
    rebalanced on its partition columns: adaptive execution then packs small
    partitions together and splits a hot one, so each folder gets a few
    well-sized files instead of one file per task.  Pass ``rebalance=False``
    when the rows already arrive grouped by partition (e.g. generated from a
    table stored with the same partitioning), to spare the extra shuffle; each
    task then keeps a file open per folder instead of sorting its rows first.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if partition_by and not rebalance:
        # Small row groups: every open file holds one in memory.
        writer = writer.option("parquet.block.size", OPEN_FILE_BYTES)
    settings = {} if rebalance else {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}
    with _settings(df.sparkSession, settings):
        writer.parquet(path)


@contextlib.contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the time of one write."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def new_build(path: str) -> str:
    """A new folder below ``path`` for one build of a stage; later builds sort last."""
    return f"{path}/build-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_build(spark: SparkSession, path: str) -> str | None:
    """The newest completely written build of a stage, or None."""
    fs, folder = _hadoop_path(spark, path)
    if not fs.exists(folder):
        return None
    names = sorted((entry.getPath().getName() for entry in fs.listStatus(folder)), reverse=True)
    return next((f"{path}/{name}" for name in names if is_complete(spark, f"{path}/{name}")), None)


def code_digest() -> str:
    """A digest of the code that builds stored tables, so that a corrected rule never reads old results."""
    import claimcost.functions
    import claimcost.operators

    digest = hashlib.sha256()
    for package in (claimcost.functions, claimcost.operators):
        for module in sorted(m.name for m in pkgutil.iter_modules(package.__path__)):
            digest.update(pkgutil.get_data(package.__name__, f"{module}.py") or b"")
    return digest.hexdigest()


def fingerprint(spark: SparkSession, paths: list[str], extra: dict | None = None, given: bool = False) -> str:
    """A digest of the input tables (size, number of files, time of change), the code and ``extra``.

    Each table takes one request to the file system, however many files it
    has.  Tables given as DataFrames, and tables that this client cannot look
    at, get a name that no other run has.
    """
    entries = []
    for path in sorted(paths):
        if given:
            return uuid.uuid4().hex[:16]
        try:
            fs, hpath = _hadoop_path(spark, path)
            if fs.exists(hpath):
                summary = fs.getContentSummary(hpath)
                entries.append((path, summary.getLength(), summary.getFileCount(),
                                fs.getFileStatus(hpath).getModificationTime()))
        except Exception:
            return uuid.uuid4().hex[:16]
    payload = json.dumps({"tables": entries, "code": code_digest(), "extra": extra or {}}, sort_keys=True, default=str)
    return hashlib.sha256(payload.encode("utf-8")).hexdigest()[:16]
