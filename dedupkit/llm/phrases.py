"""Fixed phrases of each language: words that stand together more often than their parts explain.

Phrases of two to four words are counted in counting quotient filters. A
phrase is the numbers of its words, packed into one integer. An invertible
permutation scatters these integers evenly; the upper bits of the result, the
quotient, say where in the filter a counter belongs, and all other bits, the
remainder, are stored. Nothing is rounded off, so the filter is a compact and
exact table of counts, from which the phrases can be read back.

Each slice of the corpus fills filters of its own, one for phrases of two words
and one for longer ones. Filters are cut into
ranges of quotients, and the sorted parts of one range are merged in one task.
The permutation makes the ranges equally large, whatever phrases are common.

Only words that are frequent enough to be in a result get numbers. Each slice
receives the numbers of its own words by a join, so no task and no broadcast
ever holds the whole vocabulary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dedupkit.llm.texts import mix, stored
from dedupkit.sources.tables import table

LONGEST = 4
SLICE_WORDS = 1 << 21
RANGE_COUNTERS = 1 << 19
ROUND_KEYS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
#: Capital letters become small ones, ends of pieces a full stop, tabs a space.
PIECES = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNK = 1 << 20


def _tokens(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, with ``b"."`` between pieces, some at a time."""
    text, at = text.translate(PIECES), 0
    while at < len(text):
        end = text.find(b" ", at + CHUNK)
        end = len(text) if end < 0 else end
        yield text[at:end].replace(b".", b" . ").split()
        at = end


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers: 0 ends a piece, others count the distinct words of the slice from 1."""
    part = TaskContext.get().partitionId()

    def packed() -> pa.RecordBatch:
        codes = np.concatenate(held)
        own = [(lang, pa.array(codes_of, pa.binary()), np.fromiter(codes_of.values(), np.int64)) for lang, codes_of in known.items()]
        code = np.concatenate([c for _, _, c in own])
        langs = pa.concat_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(c)) for lang, _, c in own])
        words = pa.StructArray.from_arrays(
            [pa.array(code), langs, pa.concat_arrays([w for _, w, _ in own]), pa.array(np.bincount(codes, minlength=code.max() + 1)[code])],
            names=["code", "lang", "word", "times"],
        ).filter(pa.array(code > 0))
        data = pa.compress(codes.astype(np.uint32).tobytes(), codec="zstd", asbytes=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([(part << 32) + number]), pa.array([len(codes)]), pa.array([data], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)],
            names=["slice", "size", "codes", "words"],
        )

    def empty():
        fresh = count(1)
        return [], defaultdict(lambda: defaultdict(fresh.__next__, {b".": 0})), 0

    number, (held, known, size) = 0, empty()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for tokens in _tokens(text.as_py() or b""):
                held.append(np.fromiter(map(known[lang].__getitem__, tokens), np.int64, len(tokens)))
                size += len(tokens)
            held.append(np.zeros(1, np.int64))
            if size >= SLICE_WORDS:
                yield packed()
                number, (held, known, size) = number + 1, empty()
    if size:
        yield packed()


def permuted(high: np.ndarray, low: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Scramble integers given as two halves of ``half`` bits. ``restored`` undoes it."""
    shift = np.uint64(64 - half)
    for key in ROUND_KEYS:
        high, low = low, high ^ (mix(low * key + key) >> shift)
    return high, low


def restored(high: np.ndarray, low: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - half)
    for key in reversed(ROUND_KEYS):
        high, low = low ^ (mix(high * key + key) >> shift), high
    return high, low


def _bytes(values: np.ndarray) -> bytes:
    """Unsigned numbers with as many bytes each as the largest needs, which the first byte tells."""
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _numbers(data: bytes) -> np.ndarray:
    stored_as = np.frombuffer(data, np.uint8, offset=1).reshape(-1, data[0])
    full = np.zeros((len(stored_as), 8), np.uint8)
    full[:, : data[0]] = stored_as
    return full.view("<u8").ravel()


def counted(high: np.ndarray, low: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct integers in order, with the sum of their ``times`` (1 each by default)."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))[: len(high)])
    sums = np.diff(np.append(first, len(high))) if times is None else np.add.reduceat(times[order], first) if len(first) else times
    return high[first], low[first], sums.astype(np.uint64)


def to_filter(high: np.ndarray, low: np.ndarray, times: np.ndarray, bits: int) -> dict[str, bytes]:
    """A counting quotient filter of sorted integers whose upper half has ``bits`` bits that differ.

    ``runs`` tells how many counters each quotient has; the remainder is kept
    in ``upper`` and ``lower``.
    """
    rest = np.uint64(max(bits - max(len(high) - 1, 1).bit_length(), 0))
    own = high & np.uint64((1 << bits) - 1)
    runs = np.bincount((own >> rest).astype(np.int64), minlength=1 << (bits - int(rest)))
    return {"rest": int(rest), "runs": _bytes(runs), "upper": _bytes(own & ((np.uint64(1) << rest) - np.uint64(1))), "lower": _bytes(low), "times": _bytes(times)}


def from_filter(part: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted integers (bits that differ of the upper half, lower half) and their counts."""
    runs = _numbers(part["runs"]).astype(np.int64)
    quotient = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    return (quotient << np.uint64(part["rest"])) | _numbers(part["upper"]), _numbers(part["lower"]), _numbers(part["times"])


FILTER = "half int, range int, rest int, runs binary, upper binary, lower binary, times binary"


def _fill_filter(word_bits: int, range_bits: int):
    """The filters of a slice, one row per range, from its texts and the numbers of its frequent words."""
    names = [f.split()[0] for f in FILTER.split(", ")]

    def split(high: np.ndarray, low: np.ndarray, half: int) -> list[dict]:
        high, low, times = counted(*permuted(high, low, half))
        edges = np.searchsorted(high, np.arange(1, 1 << range_bits, dtype=np.uint64) << np.uint64(half - range_bits))
        cuts = zip([0, *edges], [*edges, len(high)])
        return [{"half": half, "range": i, **to_filter(high[a:b], low[a:b], times[a:b], half - range_bits)} for i, (a, b) in enumerate(cuts) if a < b]

    def fill(texts: pa.Table, numbers: pa.Table) -> pa.Table:
        parts = []
        if texts.num_rows and numbers.num_rows:
            code = numbers["code"].to_numpy()
            number = np.zeros(code.max() + 1, np.uint64)
            number[code] = numbers["number"].to_numpy()
            size, data = texts["size"][0].as_py(), texts["codes"][0].as_py()
            codes = np.frombuffer(pa.decompress(data, 4 * size, codec="zstd"), np.uint32)
            # Rare words end a piece, as no frequent phrase has one.
            words = np.append(np.where(codes < len(number), number[np.minimum(codes, len(number) - 1)], np.uint64(0)), np.zeros(LONGEST, np.uint64))
            shift = np.uint64(word_bits)
            at = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
            parts += split(words[at], words[at + 1], word_bits)
            at = at[words[at + 2] > 0]
            # A phrase of three words has 0 as its fourth, as a piece ends there or it is left out.
            highs, lows = [(words[at] << shift) | words[at + 1]], [words[at + 2] << shift]
            at = at[words[at + 3] > 0]
            highs.append((words[at] << shift) | words[at + 1])
            lows.append((words[at + 2] << shift) | words[at + 3])
            parts += split(np.concatenate(highs), np.concatenate(lows), 2 * word_bits)
        types = [*[pa.int32()] * 3, *[pa.binary()] * 4]
        return pa.table([pa.array([p[n] for p in parts], t) for n, t in zip(names, types)], names=names)

    return fill


def _merge_filters(word_bits: int, range_bits: int, least: int):
    """Add up the filters of one range and read back the phrases that occur ``least`` times."""
    shift, one = np.uint64(word_bits), np.uint64((1 << word_bits) - 1)

    def merge(rows: pa.Table) -> pa.Table:
        parts = [from_filter(r) for r in rows.to_pylist()]
        high, low, times = counted(*(np.concatenate(x) for x in zip(*parts)))
        often = times >= least
        half = rows["half"][0].as_py()
        top = np.uint64(rows["range"][0].as_py()) << np.uint64(half - range_bits)
        high, low = restored(high[often] | top, low[often], half)
        words = np.stack([high, low] if half == word_bits else [high >> shift, high & one, low >> shift, low & one], 1)
        ends = np.concatenate(([0], np.cumsum((words > 0).sum(1))))
        numbers = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[words > 0].view(np.int64)))
        return pa.table([numbers, pa.array(times[often].view(np.int64))], names=["words", "f"])

    return merge


def _numbered(words: DataFrame) -> tuple[DataFrame, int]:
    """Number the rows from 1 without gaps and return the largest number. Only one count per partition reaches the driver."""
    rows = stored(words.withColumn("row", F.monotonically_increasing_id()), "phrases")
    part = F.shiftright("row", 33)
    sizes = rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    before, starts = 1, []
    for r in sizes:
        starts.append((r["part"], before))
        before += r["count"]
    offsets = words.sparkSession.createDataFrame(starts, "part bigint, start bigint")
    within = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(offsets), part == F.col("part")).withColumn("number", F.col("start") + within).drop("row", "part", "start"), before - 1


def phrase_counts(docs: DataFrame, text: str = "text", group: str = "lang", least: int = 30) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of all phrases of up to four words that occur ``least`` times in their language.

    Returns three tables: ``words`` (numbers of the phrase's words) and its
    count ``f``; ``lang``, ``word`` and ``number`` of each frequent word; and
    ``lang`` with the number ``n`` of all its words.
    """
    source = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").cast("binary"))
    layout = "slice bigint, size bigint, codes binary, words array<struct<code: bigint, lang: string, word: binary, times: bigint>>"
    slices = stored(source.mapInArrow(_slices, layout), "phrases")
    used = slices.select("slice", F.explode("words").alias("w")).select("slice", "w.*")
    totals = stored(used.groupBy("lang", "word").agg(F.sum("times").alias("f")), "phrases")
    frequent, most = _numbered(totals.where(F.col("f") >= least))
    frequent = stored(frequent, "phrases")

    word_bits = max(most.bit_length(), 1)
    if word_bits > 31:
        raise ValueError("more than two thousand million frequent words")
    occurrences = frequent.agg(F.sum("f")).first()[0] or 0
    # Every occurrence starts at most three phrases of two words or more.
    range_bits = min((3 * occurrences // RANGE_COUNTERS).bit_length(), word_bits)
    numbers = used.join(frequent, ["lang", "word"]).select(F.col("slice").alias("of"), "code", "number")
    filters = slices.select("slice", "size", "codes").groupBy("slice").cogroup(numbers.groupBy("of")).applyInArrow(_fill_filter(word_bits, range_bits), FILTER)
    phrases = filters.groupBy("half", "range").applyInArrow(_merge_filters(word_bits, range_bits, least), "words array<bigint>, f bigint")
    counts = stored(phrases.unionByName(frequent.select(F.array("number").alias("words"), "f")), "phrases")
    return counts, frequent.select("lang", "word", "number"), totals.groupBy("lang").agg(F.sum("f").alias("n"))


def _part(start, size):
    return F.slice("words", start, size)


def fixed_phrases(docs: DataFrame, text: str = "text", group: str = "lang", least: int = 30, absorbed: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how tightly their words belong together.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases
    are two to four words in a row within a piece, split at spaces and tabs. A
    phrase with ``a`` occurrences is cut in two at each place; where the parts
    occur ``l`` and ``r`` times, it scores ``2000000 * a / (l + r)``, rounded
    down, and its lowest score counts (of equal ones that after fewest words).
    Phrases with fewer than ``least`` occurrences are left out, as are those
    that stand inside a longer phrase in ``absorbed`` percent of cases.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``. Ties in score go to the higher ``a``, then
    to the phrase that comes first in byte order. A NULL language is ``und``, a
    NULL text is empty, and repeated rows count each time. Without a frequent
    phrase the result is empty.
    """
    counts, dictionary, totals = phrase_counts(docs, text, group, least)
    length = F.size("words")
    phrases = counts.where(length > 1).select("words", F.col("f").alias("a"))

    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    sides = F.array(F.struct(F.lit(True).alias("left"), _part(1, F.col("k")).alias("part")), F.struct(F.lit(False).alias("left"), _part(F.col("k") + 1, length - F.col("k")).alias("part")))
    parts = cuts.select("words", "a", "k", F.explode(sides).alias("s")).select("words", "a", "k", "s.*")
    found = parts.join(counts.withColumnRenamed("words", "part"), "part").groupBy("words", "a", "k").agg(
        F.max(F.when(F.col("left"), F.col("f"))).alias("l"), F.max(F.when(~F.col("left"), F.col("f"))).alias("r")
    )
    score = F.expr("(2000000BD * a) div (l + r)").alias("score")
    scored = found.groupBy("words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    starts = F.explode(F.sequence(F.lit(1), length - F.col("m") + 1)).alias("at")
    inside = phrases.where(length > 2).select("words", "a", F.explode(F.sequence(F.lit(2), length - 1)).alias("m")).select("words", "a", "m", starts)
    longer = inside.groupBy(_part(F.col("at"), F.col("m")).alias("words")).agg(F.max("a").alias("longer"))
    free = scored.join(longer, "words", "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed))

    word = F.struct("at", F.col("word").cast("string").alias("word"))
    spelled = (
        free.select("words", "a", "cut", F.posexplode("words").alias("at", "number")).join(dictionary, "number")
        .groupBy("words").agg(F.first("lang").alias("lang"), F.first("a").alias("a"), F.first("cut").alias("cut"), F.sort_array(F.collect_list(word)).alias("spelled"))
        .select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # First the best of each of many shares of a language, so that no task sorts all its phrases.
    share = spelled.withColumn("share", F.pmod(F.hash("phrase"), F.lit(64)))
    best = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most fixed phrases of each language of ``documents``."""
    return fixed_phrases(table(spark, data_dir, "documents"))
