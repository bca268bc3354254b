"""Running numpy code over the texts of a DataFrame, and hashing words.

Texts reach Python in Arrow batches and are handled in slices of a few
megabytes, so memory follows the longest text, not the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dedupkit.session import new_run_dir

SLICE_BYTES = 4 << 20
ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()), "array<double>": pa.list_(pa.float64()),
}
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACES = b" \t\n\x0b\x0c\r"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back.

    Cuts the lineage: later jobs and lost executors reread files instead of
    running the steps before it again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``SLICE_BYTES``; a longer text has one of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_texts(df: DataFrame, fn: Callable[[list[bytes]], Sequence], outputs: str, text: str = "text", keep: Sequence[str] | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Append the columns that ``fn`` computes from each text.

    ``fn`` gets a list of texts as UTF-8 bytes (NULL as empty) and returns one
    sequence of values per column of ``outputs``, a DDL string. Of the input's
    columns only ``keep`` (all by default) pass through; an input column with
    the name of an output is replaced by it. The columns ``also`` are given to
    ``fn`` as further lists.
    """
    fields = StructType.fromDDL(outputs)
    taken = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*(F.col(f"`{c}`") for c in kept), *(F.col(c).alias(f"also {c}") for c in also), F.col(text).cast("string").cast("binary").alias("text bytes"))
    types = [ARROW[f.dataType.simpleString()] for f in fields]
    names = [*kept, *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(batch.num_columns - 1).to_pylist()]
            more = [batch.column(len(kept) + i).to_pylist() for i in range(len(also))]
            for a, b in slices(texts):
                values = [pa.array(v, t) for v, t in zip(fn(texts[a:b], *(m[a:b] for m in more)), types)]
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(kept))), *values], names=names)

    return source.mapInArrow(run, StructType([*source.schema.fields[: len(kept)], *fields.fields]))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers = {BASE: np.ones(1, np.uint64), pow(BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for later calls while small."""
    known = _powers[base]
    if len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


class SpanHashes:
    """64-bit hashes of any spans of a byte string, equal for equal content wherever it stands."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.shift = powers(pow(BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, starts, ends) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])


IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated words, and where each text's words begin (one more entry than texts)."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    if len(edges) % 2:
        edges = np.append(edges, len(data))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return SpanHashes(data)(starts, ends), np.searchsorted(starts, text_starts)
