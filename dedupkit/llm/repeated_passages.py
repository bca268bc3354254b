"""Removing passages that occur more than once in a corpus, exactly.

Any string of ``length`` bytes that starts at two places is removed at both.
Finding them takes the sorted order of suffixes and the length of the prefix
that neighbours share, as in a suffix array. It is built column by column for
many texts at once: each round puts one more symbol in front of every suffix,
re-sorts them by it (which only needs the order before) and updates the common
prefixes. This is how the Burrows-Wheeler transform of a collection grows.

One order over a whole corpus would need as many rounds as its longest text
has bytes. Instead, the construction runs over contexts: of each string of
``length`` bytes the 64-byte piece with the smallest hash is its anchor, and
equal strings have equal anchors at the same place. Anchors that occur once
are dropped by counting. For the others, the text around the anchor that holds
all strings with it is cut out, and the contexts of one anchor are sorted in
one task, in blocks read in order of anchors. A round is a column of aligned
contexts, so the number of rounds is fixed.

An anchor with very many different contexts, such as a notice that stands in
a third of all texts, is not gathered in a task: its strings are counted by
hash, which Spark pre-aggregates before shuffling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.llm.texts import SpanHashes, map_texts, mix, stored
from dedupkit.sources.tables import table

LENGTH = 400
ANCHOR = 64
BLOCK_ROWS = 20_000
#: Most contexts of one anchor that are sorted in one task.
MOST_CONTEXTS = BLOCK_ROWS
END = 256  # stands outside a text and equals nothing, not even itself
_AT_BITS = np.uint64(24)


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash and context hash of the anchors of all strings of ``length`` bytes."""
    n, width = len(text), length - ANCHOR + 1
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = SpanHashes(np.frombuffer(text, np.uint8))
    places = np.arange(n - ANCHOR + 1)
    pieces = hashes(places, places + ANCHOR)
    found = []
    step = (1 << int(_AT_BITS)) - width
    for begin in range(0, len(pieces) - width + 1, step):
        own = pieces[begin : begin + step + width - 1]
        # Hash and position in one value: the minimum is the leftmost of the smallest.
        ranked = (own >> _AT_BITS << _AT_BITS) | np.arange(len(own), dtype=np.uint64)
        blocks = np.full(-(-len(own) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        blocks[: len(own)] = ranked
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(own) - width + 1
        least = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
        found.append(begin + np.unique(least & np.uint64((1 << int(_AT_BITS)) - 1)).astype(np.int64))
    at = np.unique(np.concatenate(found))
    return at, pieces[at], hashes(np.maximum(at + ANCHOR - length, 0), np.minimum(at + length, n))


def repeated_starts(columns: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which each text has a string of ``length`` symbols that another text has there too.

    ``columns[j]`` holds symbol ``j`` of every text, ``END`` outside of it.
    Texts without such a string get a last column of -1. Columns are inserted
    from the last to the first.
    """
    width, n = columns.shape
    order, common = np.arange(n), np.zeros(n + 1, np.int32)  # common[i]: of suffixes i - 1 and i
    first, last = np.full(n, width), np.full(n, -1)
    for j in range(width - 1, -1, -1):
        symbols = columns[j][order]
        new = np.argsort(symbols, kind="stable")
        symbols = symbols[new]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != END)) + 1
        grown = np.zeros(n + 1, np.int32)
        if len(same):
            # What two suffixes share is the least that neighbours between them shared before, and the new symbol.
            ranges = np.stack([new[same - 1] + 1, new[same] + 1], 1).ravel()
            grown[same] = np.minimum.reduceat(common, ranges)[::2] + 1
        order, common = order[new], grown
        if j <= width - length:
            repeated = order[(common[:-1] >= length) | (common[1:] >= length)]
            first[repeated] = j
            last[repeated] = np.maximum(last[repeated], j)
    return first, last


def _aligned(contexts: list[bytes], lefts: np.ndarray, length: int) -> np.ndarray:
    """The contexts as columns, with all anchors in the same column."""
    columns = np.full((2 * length - ANCHOR, len(contexts)), END, np.uint16)
    for i, (context, left) in enumerate(zip(contexts, lefts)):
        start = length - ANCHOR - left
        columns[start : start + len(context), i] = np.frombuffer(context, np.uint8)
    return columns


def _sort_contexts(length: int):
    def solve(rows: pa.Table) -> pa.RecordBatch:
        left = rows["left"].to_numpy()
        contexts = rows["context"].to_pylist()
        first, last = repeated_starts(_aligned(contexts, left, length), length)
        # A context that occurs several times is inserted once; all its strings repeat.
        several = rows["times"].to_numpy() > 1
        first[several] = (length - ANCHOR - left)[several]
        last[several] = (first + [len(c) - length for c in contexts])[several]
        shift = length - ANCHOR - left
        return pa.RecordBatch.from_arrays(
            [rows["anchor"].combine_chunks(), rows["around"].combine_chunks(), pa.array(first - shift, pa.int32()), pa.array(np.where(last < 0, -1, last - shift), pa.int32())],
            names=["anchor", "around", "first", "last"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            held = part if held is None else pa.concat_tables([held, part])
            if held.num_rows >= BLOCK_ROWS:
                anchor = held["anchor"].to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if cut:
                    yield solve(held.slice(0, cut))
                    held = held.slice(cut)
        if held is not None and held.num_rows:
            yield solve(held)

    return run


def _window_hashes(length: int):
    """Hashes of the strings of each context; equal for equal strings at the same place from the same anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts, anchor, around, times, left = (batch.column(c) for c in ("context", "anchor", "around", "times", "left"))
            for i, context in enumerate(contexts.to_pylist()):
                starts = np.arange(len(context) - length + 1)
                own = SpanHashes(np.frombuffer(context, np.uint8))(starts, starts + length)
                place = mix(np.uint64(anchor[i].as_py() & (1 << 64) - 1) + (left[i].as_py() - starts + length).astype(np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "string": mix(own ^ place).view(np.int64), "start": starts.astype(np.int32), "times": np.full(len(starts), times[i].as_py()),
                    "anchor": np.full(len(starts), anchor[i].as_py()), "around": np.full(len(starts), around[i].as_py()),
                })

    return run


def repeated_spans(docs: DataFrame, text: str = "text", id_col: str = "doc_id", length: int = LENGTH, hot: int = MOST_CONTEXTS) -> DataFrame:
    """Bytes of each text covered by a string of ``length`` bytes that starts at another place too.

    Returns ``row_key`` (hash of id and text) and ``spans``, an array of ``start``
    and ``stop`` that may overlap, for texts that have any. Strings never cross
    texts; overlapping occurrences in one text count. Repeated rows are
    occurrences of their own.
    """
    keyed = docs.select(F.xxhash64(id_col, text).alias("row_key"), F.col(text).alias("text"))

    def describe(texts: list[bytes]) -> list:
        return list(zip(*((at, a.view(np.int64), c.view(np.int64)) for at, a, c in (anchors(t, length) for t in texts))))

    listed = map_texts(keyed, describe, "at array<int>, anchor array<bigint>, around array<bigint>", keep=["row_key"])
    every = stored(listed.select("row_key", F.explode(F.arrays_zip("at", "anchor", "around")).alias("x")).select("row_key", "x.*"), "passages")
    often = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = stored(every.join(often, "anchor"), "passages")

    contexts = shared.groupBy("anchor", "around").agg(F.count("*").alias("times"), F.min(F.struct("row_key", "at")).alias("one")).select("anchor", "around", "times", "one.*")
    left = F.least("at", F.lit(length - ANCHOR))
    cut = contexts.join(keyed, "row_key").select(
        "anchor", "around", "times", left.alias("left"),
        F.substring(F.col("text").cast("binary"), F.col("at") - left + 1, left + length).alias("context"),
    )
    sizes = contexts.groupBy("anchor").agg(F.count("*").alias("contexts")).where(F.col("contexts") > hot).select("anchor", F.lit(True).alias("hot"))
    cut = stored(cut.join(sizes, "anchor", "left"), "passages")

    few = cut.where("hot is null").select("anchor", "around", "times", "left", "context")
    sorted_ = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort_contexts(length), "anchor bigint, around bigint, first int, last int")
    solved = sorted_.where("last >= 0")
    many = cut.where("hot").mapInArrow(_window_hashes(length), "string bigint, start int, times bigint, anchor bigint, around bigint")
    twice = many.groupBy("string").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
    solved = solved.unionByName(many.drop("times").join(twice, "string").groupBy("anchor", "around").agg(F.min("start").alias("first"), F.max("start").alias("last")))

    start = F.greatest(F.col("at") - (length - ANCHOR), F.lit(0))
    span = F.struct((start + F.col("first")).alias("start"), (start + F.col("last") + length).alias("stop"))
    return shared.join(solved, ["anchor", "around"]).groupBy("row_key").agg(F.collect_set(span).alias("spans"))


def without_spans(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The text without the spans, and the number of runs removed."""
    parts, at, runs, end = [], 0, 0, -1
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
        if start > end:
            parts.append(text[at:start])
            runs += 1
        end = at = max(end, stop)
    return b"".join([*parts, text[at:]]), runs


def remove_repeats(docs: DataFrame, text: str = "text", id_col: str = "doc_id", length: int = LENGTH, keep: list[str] | None = None) -> DataFrame:
    """Append what is left of each text without strings that start at another place too.

    ``n_bytes``: length of the text in UTF-8; ``kept_bytes``: the remaining
    bytes, which may begin or end inside a character; ``n_spans``: number of
    runs removed. NULL counts as empty. Input columns with these names are
    replaced; ``keep`` limits the other columns that pass through.
    """
    found = repeated_spans(docs, text, id_col, length).select(F.col("row_key").alias("key of row"), F.col("spans").alias("repeated spans"))
    keyed = docs.withColumn("key of row", F.xxhash64(id_col, text)).join(found, "key of row", "left")

    def cut(texts: list[bytes], spans: list) -> list:
        kept = [without_spans(t, s) for t, s in zip(texts, spans)]
        return [[len(t) for t in texts], [k for k, _ in kept], [n for _, n in kept]]

    kept = docs.columns if keep is None else keep
    return map_texts(keyed, cut, "n_bytes bigint, kept_bytes binary, n_spans bigint", text, kept, also=["repeated spans"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of ``documents``: bytes removed because a string of 400 bytes repeats, and a digest of the rest."""
    cleaned = remove_repeats(table(spark, data_dir, "documents"), keep=["doc_id"])
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"), "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )
