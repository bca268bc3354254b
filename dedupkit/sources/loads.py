"""A deduplicated table filled by repeated loads, with a log of what each load did.

Layout::

    <table>/rows/attempt=<id>/part-*.parquet     rows that one attempt of a load added
    <table>/log/token=<load>/attempt=<id>/...    one row about the load, and its marker

The log entry is written last and makes the load count: its folder names the
attempt whose rows belong to the table. A load interrupted before leaves rows that no
entry names; nobody reads them, and the next run does the load again.
Stored rows are never changed. Loads run one after another.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dedupkit.operators.joins import key_struct
from dedupkit.operators.rows import keep_top
from dedupkit.sources import fs
from dedupkit.sources.batches import MARKER, committed_attempts, committed_attempts_for, read_committed

LOG = "load string, received_rows bigint, new_keys bigint, known_keys bigint"
#: Words of 64 bits that a load sends to all tasks at most.
MAX_WORDS = 1 << 20


def load_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per finished load: rows received, keys added, and keys that earlier loads had stored."""
    return read_committed(spark, f"{path.rstrip('/')}/log", LOG)


def loaded_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of all finished loads."""
    root = path.rstrip("/")
    finished = [entry.rsplit("/", 1)[1] for entry in committed_attempts(spark, f"{root}/log").values()]
    if not finished:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{root}/rows/{attempt}" for attempt in finished))


def _finish(entry: DataFrame, folder: str) -> None:
    entry.coalesce(1).write.mode("errorifexists").parquet(folder)
    fs.touch(entry.sparkSession, f"{folder}/{MARKER}")


def _maybe_among(stored: DataFrame, incoming: DataFrame, received: int) -> DataFrame:
    """The rows of ``stored`` whose ``__key`` may occur in ``incoming``: all that do, and few others.

    Each incoming key sets one of 16 bits a key, found by its hash. The words of bits are sent
    to all tasks; there are at most ``MAX_WORDS``, with which more keys only let more rows pass.
    """
    words = min(MAX_WORDS, received // 4 + 1)
    slot = F.pmod(F.xxhash64("__key"), F.lit(words * 64))
    word, bit = F.shiftright(slot, 6).alias("__word"), (slot % 64).cast("int").alias("__bit")
    bits = incoming.select(word, bit).groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits"))
    return stored.select("__key", word, bit).join(F.broadcast(bits), "__word").where("getbit(__bits, __bit) = 1").select("__key")


def load_new(df: DataFrame, path: str, load: str, keys: Sequence[str], by: Sequence[Column]) -> bool:
    """Add the first row by ``by`` of each key of ``df`` that the table lacks.

    Returns False, and changes nothing, if ``load`` was finished before.
    Incoming rows are shuffled once, as the first of their keys, and of the
    stored keys only those that may be among the incoming ones, however large
    the table has grown.
    """
    spark, root = df.sparkSession, path.rstrip("/")
    if committed_attempts_for(spark, f"{root}/log", load):
        return False
    key = key_struct(keys)
    incoming = df.withColumn("__key", key)
    received, distinct = df.agg(F.count("*"), F.count_distinct(key)).first()
    stored = _maybe_among(loaded_rows(spark, path, df.schema).select(key.alias("__key")), incoming, received)
    attempt = f"attempt={uuid.uuid4().hex}"
    folder = f"{root}/rows/{attempt}"
    keep_top(incoming, ["__key"], by).join(stored, "__key", "left_anti").select(*df.columns).write.mode("errorifexists").parquet(folder)
    added = spark.read.schema(df.schema).parquet(folder).count()
    _finish(spark.createDataFrame([(load, received, added, distinct - added)], LOG), f"{root}/log/token={load}/{attempt}")
    return True
