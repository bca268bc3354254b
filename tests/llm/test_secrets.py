"""Secret spans and masked texts against plain Python. All credentials are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from dedupkit.llm import secret_scan

PLAIN = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Strong spans of a text by start, then kind."""
    valid = {"assign": lambda m: len(m[1]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = [(m.start(), list(PLAIN).index(kind), m.end(), kind) for kind, p in PLAIN.items() for m in p.finditer(text) if valid[kind](m)]
    return [(start, stop, kind) for start, _, stop, kind in sorted(found)]


def plain_mask(text: str, spans: list[tuple[int, int]]) -> str:
    made, at = [], 0
    for start, stop in sorted(spans):
        if start >= at:
            made += [text[at:start], "[secret]"]
        at = max(at, stop)
    return "".join(made) + text[at:]


def random_text(seed: int, parts: int) -> str:
    rng = random.Random(seed)
    makers = [
        lambda: f"{rng.choice(['password', 'API_KEY', 'apikey', 'Secret', 'token'])}{rng.choice(['=', ': ', ' = ', chr(34) + ': ' + chr(34)])}{'x9' * rng.randrange(1, 6)}",
        lambda: "AKIA" + "".join(rng.choices("ABC123", k=rng.randrange(10, 22))),
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.randrange(18, 40))),
        lambda: rng.choice(["é", "😀 text", "\n", "word", "https://example.com/a", "user=someone"]) * rng.randrange(1, 400),
        lambda: "token=" + "0a1b2c3d" * 4,
    ]
    return rng.choice([" ", "", "\n"]).join(rng.choice(makers)() for _ in range(parts))


def test_spans_and_masks_equal_plain_python(spark):
    texts = [random_text(i, n) for i, n in enumerate([1, 3, 10, 40, 127, 128, 129, 400, 700] * 3)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = secret_scan.find_secrets(docs)
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, found).collect()}
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert [(s["start"], s["stop"], s["kind"]) for s in row["strong"]] == plain_spans(text or "")
        spans = [(s["start"], s["stop"]) for s in row["strong"] + row["linked"]]
        assert masked[row["doc_id"]] == (text and plain_mask(text, spans))


def test_a_megabyte_of_secrets_takes_seconds(spark):
    text = "password=abcdef1 " * 60_000
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    began = time.monotonic()
    found = secret_scan.find_secrets(docs)
    assert len(found.first()["strong"]) == 60_000
    assert secret_scan.mask_secrets(docs, found).first()["text"] == "[secret] " * 60_000
    assert time.monotonic() - began < 60
