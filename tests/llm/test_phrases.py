"""Phrase mining against plain counting, and the filter's exact round trip. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from dedupkit.llm import phrases


def plain_phrases(rows, least, top=2000):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang, low = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            counts.setdefault(lang, Counter()).update(tuple(own[i : i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        found = []
        for p, a in often.items():
            if not (longer[p] and 100 * longer[p] >= 80 * a):
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def made_up_rows():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)] + ["É", "é", "\x1cx", "New", "york"]
    fixed = ["new York City", "by and large .", "w1\tw2  w3 w4 w5", "É é"]
    texts = [" ".join(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) + rng.choice(["", "", ",", "\n"]) for _ in range(60)) for _ in range(60)]
    return [(("en", "fr", None, "und")[i % 4], t) for i, t in enumerate(texts)] + [("en", None), ("xx", ""), (None, " .,\n"), ("en", texts[0]), ("en", texts[0])]


@pytest.mark.parametrize("counters,top", [(1 << 19, 2000), (50, 7)])
def test_phrases_match_plain_counting(spark, monkeypatch, counters, top):
    monkeypatch.setattr(phrases, "RANGE_COUNTERS", counters)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, word string, number int").repartition(3)
    found = phrases.fixed_phrases(docs, least=5, top=top)
    assert sorted(tuple(r) for r in found.collect()) == plain_phrases(rows, 5, top)
    assert phrases.fixed_phrases(docs.where("false")).count() == 0


def test_slices_may_end_anywhere(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 5)
    text = "Some longer text, with pieces.And\tmore"
    assert [t for part in phrases._tokens(text.encode()) for t in part] == b"some longer text . with pieces . and more".split()


def test_filter_gives_back_what_went_in():
    rng = np.random.default_rng(2)
    for half, n in ((2, 9), (10, 300), (62, 5000), (36, 1)):
        high, low = rng.integers(0, 1 << half, (2, n), np.uint64)
        back = phrases.restored(*phrases.permuted(high, low, half), half)
        assert (back[0] == high).all() and (back[1] == low).all()
        truth = Counter(zip(high.tolist(), low.tolist()))
        a, b, times = phrases.from_filter(phrases.to_filter(*phrases.counted(high, low), half))
        assert dict(zip(zip(a.tolist(), b.tolist()), times.tolist())) == truth
