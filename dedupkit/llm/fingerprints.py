"""Groups of documents with nearly equal SimHash fingerprints, by covering hash tables.

A fingerprint has 64 bits; each is the majority among the hashes of the
document's word shingles. Documents link when their fingerprints differ in
three bits or fewer.

Each bit position is given a vector of four bits. For each of the 15 other
vectors than zero there is a table, keyed by the positions whose vector has an
odd product with the table's. Any three positions have vectors to which some
table's vector is orthogonal, so that table's key leaves all three out:
fingerprints that differ only there meet in it, without exception.

Positions outside a key are free, about half of them. A key shared by very
many fingerprints is split by the same construction over its free positions,
again and again, so what meets in a task is bounded by the number of free bits.
There, a tree of links is enough for the group; pairs are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.llm.texts import LOWER, map_texts, stored
from dedupkit.operators.graph import connected_components
from dedupkit.sources.tables import table

BITS, RADIUS, SEED = 64, 3, 42
#: Most fingerprints that are compared within one key; a key with more is split.
MOST = 4096
# Single bits first: four free positions or more then always span all vectors, so that every split leaves fewer free.
VECTORS = [1, 2, 4, 8, 3, 5, 6, 7, 9, 10, 11, 12, 13, 14, 15]


def splits(mask: int = 0) -> list[int]:
    """Key masks that extend ``mask``; any three positions outside of it stay outside of one of them."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return sorted({
        mask | sum(1 << i for k, i in enumerate(free) if (VECTORS[k % len(VECTORS)] & of_table).bit_count() % 2)
        for of_table in VECTORS
    })


def fingerprint(text: bytes, words: int = 3) -> int:
    """The majority bits of the hashes of all shingles, repeats included."""
    own = text.translate(LOWER).split()
    joined = b" ".join(own)
    ends = np.cumsum([len(w) + 1 for w in own]) - 1
    if not own:
        return 0
    stops = ends[min(words, len(own)) - 1 :]
    starts = np.append(0, ends + 1)[: len(stops)]
    view = memoryview(joined)
    hashes = np.array([xxhash.xxh64_intdigest(view[a:b], SEED) for a, b in zip(starts.tolist(), stops.tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def tree_of_links(nodes: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints within ``radius`` that join the same groups as all such links."""
    ones, others, rest = [], [], nodes
    reached: list[np.ndarray] = []
    while len(rest):
        if not reached:
            reached, rest = [rest[:1]], rest[1:]
        level = reached.pop()
        for node in level:
            near = np.bitwise_count(rest ^ node) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                ones.append(np.full(len(found), node))
                others.append(found)
                reached.append(found)
            if not len(rest):
                break
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *ones]), np.concatenate([none, *others])


def _links_of_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each key; the rows come in order of keys."""

    def linked(nodes: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(starts)
        first = starts[:-1][sizes == 2]
        near = np.bitwise_count(nodes[first] ^ nodes[first + 1]) <= RADIUS
        found = [(nodes[first][near], nodes[first + 1][near])]
        found += [tree_of_links(nodes[a : a + n]) for a, n in zip(starts[:-1][sizes > 2], sizes[sizes > 2])]
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        changes = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(0)) + 1
        if len(changes):  # the last key may go on
            yield linked(held[2].view(np.uint64), np.concatenate(([0], changes)))
            held = held[:, changes[-1] :].copy()
    if held.shape[1]:
        yield linked(held[2].view(np.uint64), np.array([0, held.shape[1]]))


def fingerprint_links(nodes: DataFrame, most: int = MOST) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct ``node`` values that join all within three bits of one another into groups."""
    if most < 8:
        raise ValueError("a key of 8 fingerprints may have no free bits left to split by")
    masks, links = {0: splits()}, None
    open_keys = nodes.select("node", F.lit(0).cast("bigint").alias("mask"))
    while True:
        finer = [(_signed(m), _signed(s)) for m, own in masks.items() for s in own]
        table_of = nodes.sparkSession.createDataFrame(finer, "mask bigint, finer bigint")
        # At most 15 masks for each of the level before, whatever the data.
        keyed = open_keys.join(F.broadcast(table_of), "mask").select(F.col("finer").alias("mask"), F.col("node").bitwiseAND(F.col("finer")).alias("value"), "node")
        shared = keyed.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
        met = stored(keyed.join(shared, ["mask", "value"]), "fingerprints")
        few = met.where(F.col("n") <= most).select("mask", "value", "node")
        pairs = few.repartition("mask", "value").sortWithinPartitions("mask", "value").mapInArrow(_links_of_keys, "a bigint, b bigint")
        links = pairs if links is None else links.unionByName(pairs)
        open_keys = met.where(F.col("n") > most).select("node", "mask")
        left = [r[0] & (1 << BITS) - 1 for r in open_keys.select("mask").distinct().collect()]
        if not left:
            return stored(links.distinct(), "fingerprints")
        masks = {m: splits(m) for m in left}


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_groups(docs: DataFrame, text: str = "text", id_col: str = "doc_id", words: int = 3, most: int = MOST) -> DataFrame:
    """Each document's fingerprint and group.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (a signed long)
    and ``component_id``, the smallest id that can be reached over links.
    Words are separated by white space and A-Z are lower-cased; a text with
    fewer than ``words`` words is one shingle. NULL, empty and wordless texts
    have the fingerprint 0 and link like any other. Repeated rows share a
    group. A NULL id never stands for a group that has others.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def describe(texts: list[bytes]) -> list:
        return [np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)]

    described = stored(map_texts(source, describe, "node bigint", keep=["id"]), "fingerprints")
    nodes = stored(described.groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("copies")), "fingerprints")
    links = fingerprint_links(nodes, most)
    ends = links.select(F.col("a").alias("node"), F.col("a").alias("via")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("via")))
    placed = nodes.join(connected_components(ends, "node", "via"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(placed.join(least, "component").select("node", "component_id", "copies"), "fingerprints")

    # Fingerprints with a thousandth of all rows or more, a thousand at most, are looked up in place; only the rest is shuffled.
    total = named.agg(F.sum("copies")).first()[0] or 0
    common = F.broadcast(named.where(F.col("copies") * 1000 >= total).drop("copies"))
    rest = described.join(common, "node", "left_anti").join(named.drop("copies"), "node")
    return described.join(common, "node").unionByName(rest).select(F.col("id").alias(id_col), F.col("node").alias("fingerprint"), "component_id")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each of ``documents`` in hexadecimal digits, and the smallest id of its group."""
    groups = fingerprint_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
