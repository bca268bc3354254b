"""Rebuilding conversations from messages that quote one another.

In mail and forum archives a reply often carries what it answers as quoted
lines, marked with ``>`` once for each level. Replies trim quotes and answer
between them, so not only whole passages but also their paragraphs, lines and
sentences are hashed after normalising, and joined to the messages that first
said them. Of these, the one that said most of the quote is the parent;
following parents gives the conversation. The messages are
returned in reply order without the quotes.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dedupkit.llm.texts import LOWER, map_texts, stored
from dedupkit.operators.graph import follow_pointers

_QUOTED = re.compile(rb"^((?:[ \t]*>)+)[ \t]?", re.M)
_PARAGRAPH = re.compile(rb"\n[ \t\r]*\n")
_SENTENCE = re.compile(rb"(?<=[.!?])\s+")


def split_quotes(text: bytes) -> tuple[bytes, list[tuple[int, bytes]]]:
    """The text without quoted lines, and each quoted passage with its level.

    A passage is a run of lines of one level; deeper quotes inside it do not
    end it, so that it can be compared with what the quoted message itself said.
    """
    own, levels = [], {}
    passages: list[tuple[int, list[bytes]]] = []
    for line in text.split(b"\n"):
        mark = _QUOTED.match(line)
        if not mark:
            own.append(line)
            levels.clear()
            continue
        level = mark[1].count(b">")
        for deeper in [k for k in levels if k > level]:
            del levels[deeper]
        if level not in levels:
            levels[level] = []
            passages.append((level, levels[level]))
        levels[level].append(line[mark.end() :])
    return b"\n".join(own).strip(), [(level, b"\n".join(lines)) for level, lines in passages]


def text_parts(text: bytes) -> list[tuple[int, int, int]]:
    """Parts of a text as (kind, hash of the words in lower case, number of words).

    The kinds are the whole text, paragraphs, lines, sentences and, without
    words of their own, pairs of neighbouring lines, which tell apart messages
    that share single lines.
    """
    lines = text.split(b"\n")
    paragraphs = _PARAGRAPH.split(text)
    kinds = [[text], paragraphs, lines, [s for p in paragraphs for s in _SENTENCE.split(p)], map(b" ".join, zip(lines, lines[1:]))]
    parts = []
    for kind, pieces in enumerate(kinds):
        for piece in pieces:
            if words := piece.translate(LOWER).split():
                parts.append((kind, xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63), len(words) if kind < 4 else 0))
    return parts


def _describe(texts: list[bytes]) -> list:
    rows = []
    for text in texts:
        own, quoted = split_quotes(text)
        asked = [(level, *part) for level, passage in quoted for part in text_parts(passage)]
        rows.append((own.decode("utf-8", "replace"), list({h for _, h, _ in text_parts(own)}), *([a[i] for a in asked] for i in range(4))))
    return list(zip(*rows))


def _coverage(_: list[bytes], said: list, levels: list, kinds: list, quotes: list, words: list) -> list:
    """How well each message covers a quote; lower is better: whether it is less than half, the level, and minus the words."""
    rows = []
    for known, *asked in zip(map(set, said), levels, kinds, quotes, words):
        total: dict[int, int] = {}
        covered: dict[tuple[int, int], int] = {}
        for level, kind, quote, n in zip(*asked):
            if kind == 0:
                total[level] = total.get(level, 0) + n
            if quote in known:
                covered[level, kind] = covered.get((level, kind), 0) + n
        rows.append(min((int(2 * n < total[level]), level, -n) for (level, _), n in covered.items()))
    return list(zip(*rows)) or [[], [], []]


def reply_order(messages: DataFrame, id_col: str = "message_id", text: str = "text", scope: list[str] | None = None) -> DataFrame:
    """Messages without quotes, linked to what they answer.

    Ids are longs that grow with time and are not NULL. Returns one row for each id: the columns of
    ``scope``, the id, ``parent_id`` (NULL for a first message),
    ``thread_id`` (the id of the first message), ``depth`` and the text without
    quoted lines. The parent is the message within the same scope (such as a
    mailing list) that said most of the least deeply quoted text that can be
    found, and the earliest of several. Levels of which a message said at least
    half go first. Rows that repeat an id count once. NULL texts are empty.
    """
    scope = scope or []
    asked = ["levels", "kinds", "quotes", "words"]
    parsed = stored(
        map_texts(messages.dropDuplicates([id_col]), _describe, "own string, said array<bigint>, levels array<int>, kinds array<int>, quotes array<bigint>, words array<int>", text, [*scope, id_col]),
        "quotations",
    )
    first = parsed.select(*scope, id_col, F.explode("said").alias("quote")).groupBy(*scope, "quote").agg(F.min(id_col).alias("parent_id"))
    quoting = parsed.where(F.size("quotes") > 0)
    found = quoting.select(*scope, id_col, F.explode("quotes").alias("quote")).join(first, [*scope, "quote"]).where(F.col("parent_id") < F.col(id_col)).select(id_col, "parent_id").distinct()
    compared = found.join(quoting.select(id_col, *asked), id_col).join(parsed.select(F.col(id_col).alias("parent_id"), "said"), "parent_id")
    covered = map_texts(compared.withColumn("nothing", F.lit("")), _coverage, "weak int, level int, rest int", "nothing", [id_col, "parent_id"], also=["said", *asked])
    parents = covered.groupBy(id_col).agg(F.min(F.struct("weak", "level", "rest", "parent_id")).alias("best")).select(id_col, "best.parent_id")
    parents = stored(parents, "quotations")
    threads = follow_pointers(parents, id_col, "parent_id").select(id_col, F.col("survivor").alias("first_id"), "hops")
    return parsed.join(parents, id_col, "left").join(threads, id_col, "left").select(
        *scope, id_col, "parent_id", F.coalesce("first_id", id_col).alias("thread_id"), F.coalesce("hops", F.lit(0)).alias("depth"), F.col("own").alias(text)
    )
