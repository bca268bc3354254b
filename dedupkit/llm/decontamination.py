"""Finding benchmark questions and answers inside training documents.

Every run of ``window`` consecutive words of a benchmark item is a pattern.
All patterns go into one Aho-Corasick automaton, which finds them in a single
pass over each normalised text; positions are mapped back to the words and
characters of the original. Normalising lower-cases A-Z and treats everything
but letters, digits and non-ASCII characters as a separator.

Benchmarks are read to the driver in blocks of bounded size, one automaton
and one scan per block, so a benchmark of any size fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.llm.texts import map_texts
from dedupkit.sources.tables import table

#: ASCII that is not a letter or digit becomes a space, A-Z become lower case.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
BLOCK_BYTES = 4 << 20


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items as (id, normalised text), in lists of about ``block_bytes``."""
    block, size = [], 0
    for row in items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).where(F.col(text_col).isNotNull()).toLocalIterator():
        text = bytes(row[1]).translate(NORMAL)
        if size and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row[0], text))
        size += len(text)
    if block:
        yield block


def build_automaton(block: list[tuple[str, bytes]], window: int):
    """Automaton over all windows of the items; a match gives its number of words and the items that have it."""
    patterns: dict[str, tuple[int, set]] = {}
    for item, text in block:
        words = text.split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            # One byte is one character, so that positions in the automaton are positions in the text.
            patterns.setdefault(f" {b' '.join(part).decode('latin-1')} ", (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        automaton.add_word(pattern, value)
    automaton.make_automaton()
    return automaton


def find_windows(text: bytes, automaton) -> tuple[int, np.ndarray, set]:
    """Number of words, which of them lie in a match, and the items found."""
    words = text.translate(NORMAL).split()
    hit, items = np.zeros(len(words), bool), set()
    if words and len(automaton):
        starts = None
        for end, (n, found) in automaton.iter(f" {b' '.join(words).decode('latin-1')} "):
            if starts is None:
                starts = np.cumsum([1, *(len(w) + 1 for w in words)])
            last = int(np.searchsorted(starts, end))  # words before the space that ends the match
            hit[last - n : last] = True
            items |= found
    return len(words), hit, items


def word_spans(text: bytes, hit: np.ndarray) -> list[int]:
    """Start and end, in characters of the original text, of each run of hit words, one after the other."""
    if not hit.any():
        return []
    word = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    runs = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    at = np.stack([edges[::2][runs[::2]], edges[1::2][runs[1::2] - 1]], 1).ravel()
    first = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80  # bytes that begin a character
    return np.concatenate(([0], np.cumsum(first)))[at].tolist()


def mark_contamination(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Append what each document shares with the benchmark ``items``.

    ``n_words``: words of the text; ``n_hit``: words inside an occurrence of a
    window; ``item_ids``: sorted ids of the items found, each once; ``spans``:
    start and end of each run of hit words, in characters. An item shorter
    than the window is one pattern; items without words match nothing, and
    those with a NULL id count as hits without an id. NULL and empty documents
    have no words. Input columns with these names are replaced; ``keep``
    limits the other columns that pass through.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in item_blocks(items, item_id, item_text, block_bytes)] or [context.broadcast([])]
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in OUTPUTS]
    out = docs.select(*dict.fromkeys([*kept, text]))
    for k, block in enumerate(blocks):
        passed = kept if block is blocks[-1] else [*dict.fromkeys([*kept, text])]
        ddl = ", ".join(f"{name} {kind}" for name, kind in OUTPUTS.items())
        out = map_texts(out, _scanner(block, window), ddl, text, passed, also=["hit_words", "item_ids"] if k else [])
    return out


#: ``hit_words`` has the first and the end of each run of hit words.
OUTPUTS = {"n_words": "bigint", "n_hit": "bigint", "item_ids": "array<string>", "hit_words": "array<int>", "spans": "array<int>"}


def _scanner(block, window: int):
    built = []  # each task builds the automaton once

    def scan(texts: list[bytes], runs=None, ids=None):
        if not built:
            built.append(build_automaton(block.value, window))
        rows = []
        for i, text in enumerate(texts):
            n, hit, items = find_windows(text, built[0])
            if runs is not None:  # what earlier blocks found
                for a, b in zip(runs[i][::2], runs[i][1::2]):
                    hit[a:b] = True
                items.update(ids[i])
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
            rows.append((n, int(hit.sum()), sorted(x for x in items if x is not None), edges.tolist(), word_spans(text, hit)))
        return list(zip(*rows))

    return scan


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each of ``documents`` shares with ``benchmark``, in windows of ten words."""
    marked = mark_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
