"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns find well-formed items. A character-level tagger, trained on
what the patterns find in a sample, adds items that they miss because the
writing departs from the pattern. All kinds hold a digit or an ``@``, so the
tagger reads the stretches around those characters: in windows that overlap by
half, whose scores are averaged where they overlap before one best label
sequence is chosen for the whole stretch.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.llm.tagger import best_labels, char_codes, emissions, labelled_spans, train
from dedupkit.llm.texts import map_texts
from dedupkit.sources.tables import table

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
TRAINING_TEXTS = 1500  # texts the tagger is trained on, chosen by hash
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# An address can only begin where a row of digits does, so long rows are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]+")
_NOT_DIGIT = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the items that match a pattern and its check, sorted."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            free = match.end()
            found.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    if _CLUE.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = _NOT_DIGIT.sub("", m[0])
                if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


def stretches(text: str, margin: int = WINDOW // 2) -> list[tuple[int, int]]:
    """Parts of the text within ``margin`` characters of a digit or ``@``."""
    parts: list[list[int]] = []
    for m in _CLUE.finditer(text):
        start, end = max(0, m.start() - margin), min(len(text), m.end() + margin)
        if parts and start <= parts[-1][1]:
            parts[-1][1] = end
        else:
            parts.append([start, end])
    return [(a, b) for a, b in parts]


def _windows(start: int, end: int) -> range:
    return range(start, max(start + 1, end - WINDOW // 2), WINDOW // 2)


def _window_codes(codes: np.ndarray, at: int) -> np.ndarray:
    part = codes[at : at + WINDOW]
    return np.pad(part, (0, WINDOW - len(part)), constant_values=32)


def train_on(texts: list[str], spans: list[list[tuple[int, int, int]]], steps: int = 400) -> dict[str, np.ndarray]:
    """A tagger trained on texts whose items are given as (start, kind, end)."""
    codes, labels = [], []
    for text, found in zip(texts, spans):
        own, truth = char_codes(text), np.zeros(len(text), np.int64)
        for start, kind, end in found:
            truth[start:end], truth[start] = 2 * kind + 2, 2 * kind + 1
        for a, b in stretches(text):
            for at in _windows(a, b):
                codes.append(_window_codes(own, at))
                labels.append(np.pad(truth[at : at + WINDOW], (0, max(0, at + WINDOW - len(truth)))))
    shape = (len(codes), WINDOW)
    return train(np.array(codes, np.int64).reshape(shape), np.array(labels, np.int64).reshape(shape), len(KINDS), steps)


def tagged(texts: list[str], model: dict[str, np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of the items that the tagger sees in each text."""
    places, found = [], [[] for _ in texts]
    for i, text in enumerate(texts):
        for a, b in stretches(text):
            places.append((i, a, b))
    batch, held = [], 0
    for place in places:
        batch.append(place)
        held += len(_windows(*place[1:]))
        if held >= 2048 or place is places[-1]:
            _tag(texts, batch, model, found)
            batch, held = [], 0
    return found


def _tag(texts: list[str], places: list[tuple[int, int, int]], model: dict, found: list) -> None:
    codes = {i: char_codes(texts[i]) for i in {p[0] for p in places}}
    scores = emissions(model, np.array([_window_codes(codes[i], at) for i, a, b in places for at in _windows(a, b)]))
    k = 0
    for i, a, b in places:
        total, times = np.zeros((b - a + WINDOW, scores.shape[2])), np.zeros((b - a + WINDOW, 1))
        for at in _windows(a, b):
            total[at - a : at - a + WINDOW] += scores[k]
            times[at - a : at - a + WINDOW] += 1
            k += 1
        path = best_labels((total / np.maximum(times, 1))[: b - a], model["move"])
        found[i] += [(a + s, kind, a + e) for s, e, kind in labelled_spans(path)]


def plausible(text: str, span: tuple[int, int, int]) -> bool:
    """Whether a tagged span has what its kind cannot do without."""
    part = text[span[0] : span[2]]
    digits = len(_NOT_DIGIT.sub("", part))
    return (0 < part.find("@") < len(part) - 1, 4 <= digits <= 12 and part.count(".") >= 3, 13 <= digits <= 19, 9 <= digits <= 15)[span[1]]


def find_personal_data(docs: DataFrame, text: str = "text", id_col: str = "doc_id", keep: list[str] | None = None, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Append the personal data in each text.

    ``strict`` and ``added``: spans found by the patterns, and those that only
    the tagger sees and that overlap none of them, as flat arrays of start,
    kind (place in ``KINDS``) and end, in characters and sorted. NULL and empty
    texts have none. The tagger is trained on ``training_texts`` texts with a
    digit or ``@``, the first by a hash of id and text; all texts are searched.
    """
    sample = docs.where(F.col(text).rlike("[0-9@]")).select(F.col(text).alias("text"), F.xxhash64(id_col, text).alias("h")).orderBy("h").limit(training_texts)
    cut = map_texts(sample, lambda texts: [[_around_clues(t.decode("utf-8", "replace")) for t in texts]], "parts array<string>", keep=["h"])
    parts = [part for row in cut.orderBy("h").collect() for part in row["parts"]]
    model = docs.sparkSession.sparkContext.broadcast(train_on(parts, [well_formed(p) for p in parts]))

    def search(texts: list[bytes]) -> list:
        decoded = [t.decode("utf-8", "replace") for t in texts]
        strict, added = [well_formed(t) for t in decoded], []
        for body, own, seen in zip(decoded, strict, tagged(decoded, model.value)):
            added.append([s for s in seen if plausible(body, s) and not any(s[0] < e and b < s[2] for b, _, e in own)] if seen else [])
        return [[[x for s in spans for x in s] for spans in column] for column in (strict, added)]

    return map_texts(docs, search, "strict array<int>, added array<int>", text, keep)


def _around_clues(text: str) -> list[str]:
    return [text[a:b] for a, b in stretches(text, WINDOW)]


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of items of each kind, and all spans, for each of ``documents``."""
    found = find_personal_data(table(spark, data_dir, "documents"), keep=["doc_id"])
    names = F.array(*map(F.lit, KINDS))
    triples = lambda c: F.when(F.size(c) > 0, F.transform(
        F.sequence(F.lit(0), F.size(c) - 1, F.lit(3)),
        lambda i: F.struct(F.get(c, i).alias("start"), F.get(c, i + 1).alias("kind"), F.get(c, i + 2).alias("stop")),
    )).otherwise(F.array().cast("array<struct<start:int,kind:int,stop:int>>"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
    spans = found.select("doc_id", triples(F.col("strict")).alias("strict"), triples(F.col("added")).alias("added"))
    count = lambda k: F.size(F.filter("strict", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return spans.select(
        "doc_id", *map(count, range(len(KINDS))), F.sha2(written(F.col("strict")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("strict", "added"))).alias("spans"),
    )
