"""Groups of near-duplicate documents, by a multi-index Hamming join of MinHash signatures.

Two documents are near duplicates when the Jaccard similarity of their sets
of word shingles reaches a threshold. A signature holds 48 MinHash values cut
to 10 bits. Values at one position differ with probability 1 - similarity,
so similar documents have signatures at a small Hamming distance.

Signatures are split into 8 chunks of 6 values. By the pigeonhole principle,
two signatures that differ in at most 15 values have a chunk with at most one
difference. Leaving out each value of a chunk in turn therefore gives keys
of which such a pair shares at least one: no pair within that distance is
missed, and most pairs beyond it are found too. At a similarity of exactly 0.8
a pair shares no key about once in 5,000.

Documents with equal sets are one node. Within a key, nodes are first compared
with a few centers only, which joins a large group of copies without expanding
its pairs. Nodes that are still in different groups after that are compared
with each other. Every link is confirmed on the full sets.

Before texts are fetched, a second sketch rules pairs out: bit i tells whether
an odd number of shingles hash to i. Each shingle that only one of two sets
holds changes one bit, so the sketches differ in no more bits than the sets
in shingles. No link is lost by it, and groups of texts that are merely alike
do not have all their pairs compared in full. Texts of many thousand words
fill the sketch; for them only the distance of the signatures counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dedupkit.llm.texts import LOWER, hashed_words, map_texts, mix, slices, stored
from dedupkit.operators.graph import connected_components
from dedupkit.sources.tables import table

CHUNKS, CHUNK_VALUES, BITS = 8, 6, 10
# Pairs up to this distance are confirmed; one with a similarity of 0.8 lies beyond it once in about 10,000.
MAX_DISTANCE = 20
CENTERS = 4
PARITY_BITS = 10  # 2**10 bits
_ODD = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles, and where each text's begin.

    Letters A-Z count as lower case. A text with fewer words has one shingle
    of them all, a text without words none.
    """
    hashes, first = hashed_words([t.translate(LOWER) for t in texts])
    n_words = np.diff(first)
    count = np.where(n_words >= words, n_words - words + 1, n_words > 0)
    offsets = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], count)
    end = np.repeat(first[1:], count)
    padded = np.append(hashes, np.zeros(words, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for k in range(words):
        total += np.where(at + k < end, padded[at + k] * _ODD[k], np.uint64(0))
    return mix(total), offsets


def signatures(texts: list[bytes], words: int) -> tuple:
    """Per text: number of distinct shingles, hash of their set, the signature, one chunk to a long, and the parity sketch."""
    hashes, offsets = shingles(texts, words)
    n = len(texts)
    size, node = np.zeros(n, np.int64), np.zeros(n, np.uint64)
    parity = np.zeros((n, 1 << PARITY_BITS), np.uint8)
    for i in range(n):
        if offsets[i] < offsets[i + 1]:
            own = np.unique(hashes[offsets[i] : offsets[i + 1]])
            size[i], node[i] = len(own), mix(own ^ _ODD[0]).sum(dtype=np.uint64)
            parity[i] = np.bincount((own >> np.uint64(64 - PARITY_BITS)).astype(np.int64), minlength=1 << PARITY_BITS) & 1
    packed = np.zeros((n, CHUNKS), np.uint64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        for k in range(CHUNKS * CHUNK_VALUES):
            low = mix(np.minimum.reduceat(hashes * _ODD[k + 8], offsets[full])) >> np.uint64(64 - BITS)
            packed[full, k // CHUNK_VALUES] |= low << np.uint64(BITS * (k % CHUNK_VALUES))
    return size, node.view(np.int64), list(packed.view(np.int64)), list(np.packbits(parity, axis=1).view(np.int64))


def _chunk_keys(signature: Column) -> Column:
    """The keys of a signature: each chunk with each of its values left out."""
    every, one = (1 << (BITS * CHUNK_VALUES)) - 1, (1 << BITS) - 1
    return F.array(*(
        F.xxhash64(F.lit(c * CHUNK_VALUES + v), signature[c].bitwiseAND(F.lit(every ^ (one << (BITS * v)))))
        for c in range(CHUNKS) for v in range(CHUNK_VALUES)
    ))


def _distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Number of values in which two signatures differ."""
    high = sum(1 << (BITS * v + BITS - 1) for v in range(CHUNK_VALUES))
    low = high - sum(1 << (BITS * v) for v in range(CHUNK_VALUES))
    total = []
    for one, other in zip(a, b):
        x = one.bitwiseXOR(other)
        # A value's highest bit is set if it was, or if adding ones to the bits below carries into it.
        total.append(F.bit_count((x.bitwiseAND(F.lit(low)) + F.lit(low)).bitwiseOR(x).bitwiseAND(F.lit(high))))
    return reduce(add, total)


def _parts(sketch: Column) -> list[Column]:
    """A sketch as plain numbers: set size, chunks of the signature, words of the parity sketch."""
    return [sketch["n_shingles"], *(sketch["signature"][i] for i in range(CHUNKS)), *(sketch["parity"][i] for i in range((1 << PARITY_BITS) // 64))]


def _may_link(a: Sequence[Column], b: Sequence[Column], percent: int) -> Column:
    """Whether the ``_parts`` of two sketches leave room for a similarity of ``percent``."""
    split = 1 + CHUNKS
    differing = reduce(add, (F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a[split:], b[split:])))
    # Sets with that similarity differ in at most this share of their summed sizes.
    enough = (100 + percent) * differing <= (100 - percent) * (a[0] + b[0])
    return enough & (_distance(a[1:split], b[1:split]) <= MAX_DISTANCE)


def _spread(df: DataFrame, *by: str) -> DataFrame:
    """``df`` in as many partitions as the session sets; few bytes may mean many comparisons, so none are merged."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def _sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    found = []
    for a, b in slices(texts):
        hashes, offsets = shingles(texts[a:b], words)
        found += [np.unique(hashes[x:y]) for x, y in zip(offsets, offsets[1:])]
    return found


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    both = (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", F.col("text_a").cast("binary"), F.col("text_b").cast("binary"))
    )

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                keep = []
                for x, y in zip(*(_sets(part.column(c).to_pylist(), words) for c in (2, 3))):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, "a bigint, b bigint")


def _groups(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its group, for every linked node."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("via")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("via")))
    return connected_components(ends, "node", "via")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group of near duplicates.

    Returns one row per row of ``docs``: the id, ``row_key`` (hash of id and
    text), ``n_shingles``, ``group`` (equal for the rows of a group, NULL without
    shingles), ``component_id`` (the smallest id that can be reached over links) and ``kept`` (whether that is its own id). Documents
    link when ``100 * shared shingles >= percent * shingles in either``.
    NULL, empty and wordless texts link with nothing. Repeated rows are copies
    and share a group. Rows with a NULL id belong to groups but never stand
    for one that has ids; among themselves they have the component NULL.
    Copies are recognised by a 64-bit hash of their set.
    """
    keyed = docs.select(F.col(id_col), F.xxhash64(F.col(id_col), F.col("text")).alias("row_key"), "text")
    described = stored(
        map_texts(keyed, lambda texts: signatures(texts, words), "n_shingles bigint, node bigint, signature array<bigint>, parity array<bigint>", keep=[id_col, "row_key"]),
        "near-duplicates",
    )
    nodes = described.where("n_shingles > 0").dropDuplicates(["node"]).select("node", "row_key", F.struct("n_shingles", "signature", "parity").alias("sketch"))
    keys = nodes.select("node", F.explode(_chunk_keys(F.col("sketch.signature"))).alias("key"))
    several = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("key")
    open_keys = stored(keys.join(several, "key"), "near-duplicates")
    near = stored(nodes.join(open_keys.select("node").distinct(), "node"), "near-duplicates")
    texts = stored(keyed.join(near.select("node", "row_key"), "row_key").select("node", "text").dropDuplicates(["node"]), "near-duplicates")

    # XOR with a constant puts the nodes in another order, so that each constant gives a key another center.
    orders = [int(x) for x in _ODD[:CENTERS].view(np.int64)]
    side = near.select("node", "sketch")
    described_keys = stored(open_keys.join(side, "node"), "near-duplicates")
    ordered = [F.col("node").bitwiseXOR(F.lit(x)) for x in orders]
    centers = described_keys.groupBy("key").agg(*(F.struct(F.min_by("node", o).alias("b"), F.min_by("sketch", o).alias("sketch")).alias(f"c{i}") for i, o in enumerate(ordered)))
    close = F.filter(F.array(*(f"c{i}" for i in range(CENTERS))), lambda c: (c["b"] != F.col("node")) & _may_link(_parts(F.col("sketch")), _parts(c["sketch"]), percent))
    pairs = (
        described_keys.join(centers, "key").select("node", F.explode(F.transform(close, lambda c: c["b"])).alias("b"))
        .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
    )
    links = stored(_confirmed(pairs, texts, words, percent), "near-duplicates")
    group = _groups(links)

    side = stored(side.join(group, "node", "left").withColumn("component", F.coalesce("component", "node")), "near-duplicates")
    placed = open_keys.join(side, "node")
    split = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("key")
    apart = stored(placed.join(split, "key"), "near-duplicates")
    spread = _spread(apart, "key")
    # Plain columns, as reading them out of nested ones for every comparison would take most of the time.
    plain = ["key", "node", "component", *_parts(F.col("sketch"))]
    one, other = (spread.select(*plain).toDF(*(f"{x}{i}" for i in range(len(plain)))) for x in "ab")
    a, b = ([F.col(f"{x}{i}") for i in range(len(plain))] for x in "ab")
    close = (a[2] < b[2]) & _may_link(a[3:], b[3:], percent)
    rest = one.join(other, (a[0] == b[0]) & close).select(a[1].alias("a"), b[1].alias("b")).distinct()
    more = stored(_confirmed(rest, texts, words, percent), "near-duplicates")
    if more.limit(1).count():
        group = _groups(links.unionByName(more))

    member = (
        described.join(group, "node", "left")
        .select(id_col, "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("component"))
    )
    least = member.where("component is not null").groupBy("component").agg(F.min(id_col).alias("component_id"))
    return member.join(least, "component", "left").select(
        id_col, "row_key", "n_shingles", F.col("component").alias("group"),
        F.when(F.col("component").isNull(), F.col(id_col)).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def one_of_each_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest id, and all rows without words."""
    first = F.min(F.struct(F.col(id_col).isNull(), id_col, "row_key"))
    chosen = groups.where("group is not null").groupBy("group").agg(first.alias("first")).select(F.col("first.row_key").alias("key of row"), F.lit(True).alias("only one"))
    wordless = groups.where("group is null").select(F.col("row_key").alias("key of row"), F.lit(False).alias("only one")).distinct()
    keyed = docs.withColumn("key of row", F.xxhash64(F.col(id_col), F.col("text"))).join(chosen.unionByName(wordless), "key of row")
    nth = F.row_number().over(Window.partitionBy("key of row").orderBy("key of row"))
    return keyed.withColumn("nth row", nth).where(~F.col("only one") | (F.col("nth row") == 1)).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on shingles of four words: one row per document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), words=4).drop("row_key", "group")
