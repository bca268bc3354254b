"""Exactly-once loads into a table partitioned by batch token.

Layout of a batch table::

    <table>/token=<t>/attempt=<run>/part-*.parquet     a batch stored on its own
    <table>/token=<t>/attempt=<run>/_SUCCESS           its marker
    <table>/attempt=<run>/token=<t>/part-*.parquet     the batches stored by one run
    <table>/_complete/run=<run>/part-*.parquet         their markers

``append_once`` stores one batch and marks its folder. ``append_batches``
stores every pending token of its input in one Spark job (``partitionBy`` in
a fresh folder per run) and, once the job has committed, marks all folders it
wrote in one list, written and read by Spark: a file for every marker would
take the driver longer than the load. As a run has a folder of its own, a
batch takes a single new folder, and loads and readers list no other run. A
table with such lists keeps all its markers there. A crash before the marker
leaves an attempt without one: readers ignore it and the next load writes the
token again under a new attempt, so nothing is ever deleted or overwritten
and a retry can neither lose nor double rows. NULL and empty tokens share the
folder, and the name, that Spark gives to such partitions.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dedupkit.sources import fs

MARKER = "_SUCCESS"
#: A marker in a list: the token, the attempt that completed it, and its folder.
_MARKERS = "token string, attempt string, folder string"
_LEVELS = "token string, attempt string"
_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def _token_of(attempt_dir: str) -> str:
    part = attempt_dir.rstrip("/").split("/")[-2]
    return unquote(part.split("=", 1)[1])


def _token(col: str) -> Column:
    """The token as its folder names it."""
    text = F.col(col).cast("string")
    return F.when(text != "", text).otherwise("__HIVE_DEFAULT_PARTITION__")


def _marker_lists(spark: SparkSession, path: str) -> DataFrame | None:
    """The markers that runs of ``append_batches`` wrote; None for a table without such lists."""
    written = fs.glob(spark, f"{path.rstrip('/')}/_complete/run=*/{MARKER}")
    return spark.read.schema(_MARKERS).parquet(*(w.rsplit("/", 1)[0] for w in written)) if written else None


def _add_marker_list(markers: DataFrame, path: str, run: str) -> None:
    markers.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/_complete/run={run}")
    fs.touch(markers.sparkSession, f"{path.rstrip('/')}/_complete/run={run}/{MARKER}")


def committed_attempts(spark: SparkSession, path: str) -> dict[str, str]:
    """Map of complete token to the folder of its committed attempt.

    If concurrent writers committed a token twice, the smallest attempt id is
    taken, so every reader sees the same rows.
    """
    listed = _marker_lists(spark, path)
    if listed is not None:
        return {r["token"]: r["folder"] for r in listed.groupBy("token").agg(F.min_by("folder", "attempt").alias("folder")).collect()}
    return _marked_folders(spark, path)


def _marked_folders(spark: SparkSession, path: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for marker in sorted(fs.glob(spark, f"{path.rstrip('/')}/token=*/attempt=*/{MARKER}")):
        folder = marker.rsplit("/", 1)[0]
        found.setdefault(_token_of(folder), folder)
    return found


def _written_folders(spark: SparkSession, path: str, run: str) -> DataFrame:
    """The folders that hold files of a run. Spark lists them in parallel and opens none."""
    files = spark.read.format("binaryFile").schema(f"{_FILES}, token string").option("pathGlobFilter", "*.parquet").load(_run_folder(path, run))
    return files.select(
        _token("token").alias("token"), F.lit(run).alias("attempt"), F.regexp_replace("path", "/[^/]*$", "").alias("folder")
    ).distinct()


def _run_folder(path: str, run: str) -> str:
    return f"{path.rstrip('/')}/attempt={run}"


def write_run(df: DataFrame, path: str, token_col: str, run: str) -> None:
    """Write ``df`` as the batches of one run, without markers: readers ignore them until they are marked."""
    (
        df.withColumn("token", _token(token_col))
        # Few files per token; adaptive execution splits a token holding many rows.
        .hint("rebalance", "token")
        .write.mode("errorifexists")
        .partitionBy("token")
        .parquet(_run_folder(path, run))
    )


def append_batches(df: DataFrame, path: str, token_col: str) -> list[str]:
    """Store the rows of every token of ``df`` not yet complete in ``path``.

    Rows keep all their columns, ``token_col`` included; no column may be
    named ``token`` or ``attempt``, the folder levels. Returns the tokens
    written by this call; tokens already complete are skipped, so delivering
    the same batches again changes nothing.
    """
    reserved = {"token", "attempt"} & set(df.columns)
    if reserved:
        raise ValueError(f"columns {sorted(reserved)} name the folder levels of a batch table; rename them first")
    spark = df.sparkSession
    done = _marker_lists(spark, path)
    if done is None:
        marked = [(t, f.rsplit("attempt=", 1)[1], f) for t, f in _marked_folders(spark, path).items()]
        if marked:
            _add_marker_list(spark.createDataFrame(marked, _MARKERS), path, uuid.uuid4().hex)
            done = _marker_lists(spark, path)
    pending = df.withColumn("token", _token(token_col))
    if done is not None:
        finished = done.select("token").distinct()
        # Most repeated deliveries hold nothing new, which their tokens alone tell.
        if pending.select("token").distinct().join(finished, "token", "left_anti").isEmpty():
            return []
        pending = pending.join(finished, "token", "left_anti")
    run = uuid.uuid4().hex
    write_run(pending, path, token_col, run)
    _add_marker_list(_written_folders(spark, path, run), path, run)
    return sorted(r["token"] for r in _marker_lists(spark, path).where(F.col("attempt") == run).select("token").collect())


def append_once(df: DataFrame, path: str, token: str) -> bool:
    """Store ``df`` as the single batch ``token`` unless it is already complete.

    Returns True when rows were written. Used from streaming ``foreachBatch``
    sinks with a token derived from the micro-batch id, so a replayed
    micro-batch is skipped.
    """
    spark = df.sparkSession
    if token in committed_attempts_for(spark, path, token):
        return False
    folder = f"{path.rstrip('/')}/token={token}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    if _marker_lists(spark, path) is None:
        fs.touch(spark, f"{folder}/{MARKER}")
    else:
        run = folder.rsplit("attempt=", 1)[1]
        _add_marker_list(spark.createDataFrame([(token, run, folder)], _MARKERS), path, run)
    return True


def committed_attempts_for(spark: SparkSession, path: str, token: str) -> dict[str, str]:
    """Like ``committed_attempts`` but looks at one token only."""
    listed = _marker_lists(spark, path)
    if listed is not None:
        first = listed.where(F.col("token") == token).orderBy("attempt").first()
        return {token: first["folder"]} if first else {}
    found = sorted(fs.glob(spark, f"{path.rstrip('/')}/token={token}/attempt=*/{MARKER}"))
    return {token: found[0].rsplit("/", 1)[0]} if found else {}


def read_committed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows of the complete tokens of a batch table, without a token column.

    Attempt folders without a marker contribute nothing; a table with no
    complete token (or no folder at all) gives zero rows.
    """
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    listed = _marker_lists(spark, path)
    if listed is not None:
        return _read_listed(spark, path, declared, listed)
    folders = list(_marked_folders(spark, path).values())
    if not folders:
        return spark.createDataFrame([], declared)
    return spark.read.schema(declared).parquet(*folders)


def _read_listed(spark: SparkSession, path: str, schema: StructType, listed: DataFrame) -> DataFrame:
    """The rows of the listed folders. Those of a run are found by its folder, one for all its batches."""
    in_run = F.col("folder").rlike("/attempt=[^/]*/token=[^/]*$")
    runs = [_run_folder(path, r["attempt"]) for r in listed.where(in_run).select("attempt").distinct().collect()]
    single = [r["folder"] for r in listed.where(~in_run).select("folder").distinct().collect()]
    stored = StructType([*schema.fields, *StructType.fromDDL(_LEVELS).fields])
    # The two kinds have their folder levels in different order, which one read does not take.
    parts = [spark.read.schema(stored).option("basePath", path).parquet(*folders).select(*stored.fieldNames()) for folders in (runs, single) if folders]
    if not parts:
        return spark.createDataFrame([], schema)
    found = parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
    if len(runs) + len(single) > 1:
        first = listed.groupBy("token").agg(F.min("attempt").alias("__first"), F.max("attempt").alias("__last"))
        twice = first.where("__first < __last").drop("__last")
        if not twice.isEmpty():
            found = found.withColumn("token", _token("token")).join(twice, "token", "left").where(F.col("__first").isNull() | (F.col("attempt") == F.col("__first")))
    return found.select(*schema.fieldNames())


def compact_log(
    spark: SparkSession,
    log_path: str,
    schema: StructType | str,
    resolve,
    out_path: str,
    base_path: str | None = None,
) -> DataFrame:
    """Fold the complete tokens of a batch table into one resolved snapshot.

    ``resolve`` turns rows into the current answer (for example the newest
    row per key). The snapshot is written to ``out_path`` with the list of
    tokens it covers in ``out_path/_covered``; with ``base_path`` (an earlier
    snapshot) only tokens that snapshot does not cover are read again.
    Nothing in the log is changed or removed.
    """
    base_covered = covered_tokens(spark, base_path) if base_path else []
    attempts = committed_attempts(spark, log_path)
    fresh = [folder for token, folder in sorted(attempts.items()) if token not in set(base_covered)]
    parts = [spark.read.schema(schema).parquet(*fresh)] if fresh else []
    if base_path:
        parts.append(spark.read.schema(schema).parquet(f"{base_path.rstrip('/')}/data"))
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    rows = spark.createDataFrame([], declared)
    for part in parts:
        rows = rows.unionByName(part)
    resolve(rows).write.mode("errorifexists").parquet(f"{out_path.rstrip('/')}/data")
    tokens = sorted(set(base_covered) | set(attempts))
    spark.createDataFrame([(t,) for t in tokens], "token string").coalesce(1).write.mode("errorifexists").parquet(
        f"{out_path.rstrip('/')}/_covered"
    )
    return read_compacted(spark, out_path, log_path, schema, resolve)


def covered_tokens(spark: SparkSession, snapshot_path: str) -> list[str]:
    """The log tokens folded into a snapshot written by ``compact_log``."""
    return [r["token"] for r in spark.read.parquet(f"{snapshot_path.rstrip('/')}/_covered").collect()]


def read_compacted(spark: SparkSession, snapshot_path: str, log_path: str, schema: StructType | str, resolve) -> DataFrame:
    """The current answer: a snapshot plus every complete log token it does not cover, resolved."""
    covered = set(covered_tokens(spark, snapshot_path))
    tail = [folder for token, folder in sorted(committed_attempts(spark, log_path).items()) if token not in covered]
    rows = spark.read.schema(schema).parquet(f"{snapshot_path.rstrip('/')}/data")
    if tail:
        rows = rows.unionByName(spark.read.schema(schema).parquet(*tail))
    return resolve(rows)
