"""Fingerprint groups against comparing all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from dedupkit.llm import fingerprints


def plain_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    parts = [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes):
    """The smallest position reachable over links, for each fingerprint."""
    least = list(range(len(nodes)))
    def top(i):
        while least[i] != i:
            i = least[i]
        return i
    for i, j in combinations(range(len(nodes)), 2):
        if (nodes[i] ^ nodes[j]).bit_count() <= 3:
            a, b = sorted((top(i), top(j)))
            least[b] = a
    return [top(i) for i in range(len(nodes))]


def test_any_three_positions_stay_free_in_a_table():
    for mask in (0, fingerprints.splits()[3], (1 << 58) - 1):
        free = [i for i in range(64) if not mask >> i & 1]
        tables = fingerprints.splits(mask)
        assert all(any(not t & (1 << a | 1 << b | 1 << c) for t in tables) for a, b, c in combinations(free, 3))
        assert all(t & mask == mask and t != mask for t in tables)


def test_documents_group_as_all_pairs_do(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefé", k=4)) for _ in range(300)]
    texts = [None, "", " \n", "One", "one", "Two words", "a b c", "A  b\tc"]
    for i in range(30):
        base = rng.choices(words, k=250)
        for copy in range(4):
            changed = list(base)
            for _ in range(copy):
                changed[rng.randrange(250)] = "other"
            texts.append(" ".join(changed))
    rows = [(i + 10, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id bigint, text string, node string")
    truth = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(truth)
    assert len(set(groups)) < len(texts) - 20
    found = fingerprints.fingerprint_groups(docs).collect()
    assert len(found) == len(texts) + 3
    assert all((r["fingerprint"] & (1 << 64) - 1, r["component_id"]) == (truth[r["doc_id"] - 10], groups[r["doc_id"] - 10] + 10) for r in found)
    assert fingerprints.fingerprint_groups(docs.where("false")).count() == 0


@pytest.mark.parametrize("most", [8, 4096])
def test_crowded_keys_lose_no_link(spark, most):
    """Fingerprints that differ in a few positions only, so that all share keys."""
    rng = np.random.default_rng(5)
    spots = rng.choice(64, 14, replace=False)
    values = np.unique([sum(1 << int(b) for b in spots if rng.random() < 0.5) ^ (1 << 63) for _ in range(150)] + [7, 1 << 62])
    nodes = spark.createDataFrame([(int(v),) for v in values.astype(np.uint64).view(np.int64)], "node bigint")
    links = fingerprints.fingerprint_links(nodes, most).collect()
    at = {int(v): i for i, v in enumerate(values.astype(np.uint64).view(np.int64))}
    truth = plain_groups([int(v) for v in values])
    least = {i: i for i in range(len(values))}
    for _ in values:
        for r in links:
            a, b = at[r["a"]], at[r["b"]]
            assert (int(values[a]) ^ int(values[b])).bit_count() <= 3
            least[a] = least[b] = min(least[a], least[b])
    assert [least[i] for i in range(len(values))] == truth
