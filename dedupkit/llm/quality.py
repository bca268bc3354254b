"""Quality filtering by weak supervision.

Rules look at one trait of a text each and vote good, bad or abstain.
Expectation-maximisation estimates how often each rule is right, without any
labels, from how the votes of all documents agree; a document's posterior
probability of being good then weighs its votes. One suspicious trait alone
does not reject a document whose other traits are fine.

Documents are counted by their combination of votes, of which there are at
most three to the power of the number of rules. That table is all the driver
sees, so the estimate covers every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.llm.texts import hashed_words, map_texts, mix, stored
from dedupkit.sources.tables import table

TRAITS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_upper bigint, n_letters bigint, n_distinct_words bigint, n_odd bigint, n_odd_words bigint"
SYMBOLS = b"#*$%&|<>"
#: Characters that are rare in prose; in ``ODD_MARKED`` they all become one character.
ODD_CHARACTERS = b"!#*$%&|<>@^~_=+/\\{}[]"
ODD_MARKED = bytes(1 if b in ODD_CHARACTERS else b for b in range(256))
REPEAT_WINDOW = 8
_ODD = mix(np.arange(101, 101 + REPEAT_WINDOW, dtype=np.uint64)) | np.uint64(1)


def text_traits(texts: list[bytes]) -> list:
    """Counts of words, characters in words, symbols, repeated lines, repeated passages and letters of each text."""
    hashes, first = hashed_words(texts)
    rows = []
    for i, text in enumerate(texts):
        words = hashes[first[i] : first[i + 1]]
        data = np.frombuffer(text, np.uint8)
        counts = np.bincount(data, minlength=256)
        seen, repeated = set(), 0
        for line in text.split(b"\n"):
            if line in seen:
                repeated += bool(line.split())
            seen.add(line)
        upper, lower = int(counts[65:91].sum()), int(counts[97:123].sum())
        rows.append((
            len(words), int(counts.sum() - counts[0x80:0xC0].sum() - counts[[9, 10, 11, 12, 13, 32]].sum()),
            int(counts[list(SYMBOLS)].sum()), repeated, repeated_words(words), upper, upper + lower, len(np.unique(words)),
            int(counts[list(ODD_CHARACTERS)].sum()), sum(b"\x01" in w for w in text.translate(ODD_MARKED).split()),
        ))
    return list(zip(*rows))


def repeated_words(words: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Number of words in windows that occur twice or more, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    windows = sum(words[k : k + n] * _ODD[k] for k in range(window))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = times[which] > 1
    change = np.zeros(len(words) + 1, np.int64)
    change[:n] += starts
    change[window : window + n] -= starts
    return int((np.cumsum(change) > 0).sum())


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, good where ``good`` holds, and abstains elsewhere."""

    name: str
    bad: Column
    good: Column


def default_rules() -> list[Rule]:
    words, never = F.greatest(F.col("n_words"), F.lit(1)), F.lit(False)
    return [
        # Signs of junk. A text without the sign is not thereby good, so these abstain otherwise.
        Rule("symbols", F.col("n_symbols") > 0.2 * words, never),
        Rule("odd characters", F.col("n_odd") > 0.3 * words, never),
        Rule("capitals", (F.col("n_upper") > 0.5 * F.col("n_letters")) & (F.col("n_letters") > 0), never),
        Rule("repeated passages", F.col("n_repeat_words") > 0.2 * words, never),
        Rule("few different words", (F.col("n_distinct_words") < 0.2 * words) & (words < 2000), never),
        # Signs of prose, or of its opposite.
        Rule("plain words", F.col("n_odd_words") > 0.3 * words, F.col("n_odd_words") <= 0.05 * words),
        Rule("ordinary case", F.col("n_upper") > 0.4 * F.col("n_letters"), F.col("n_upper") <= 0.2 * F.col("n_letters")),
        Rule("word length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words), F.col("word_chars").between(3 * words, 12 * words)),
    ]


def votes_of(rules: list[Rule]) -> Column:
    """The votes as text, one character a rule: ``+`` good, ``-`` bad, ``0`` abstains."""
    return F.concat(*(F.when(r.bad, "-").when(r.good, "+").otherwise("0") for r in rules))


#: Chance of a vote for good, an abstention and a vote for bad, before any document is seen.
ON_GOOD, ON_BAD = (0.6, 0.37, 0.03), (0.1, 0.5, 0.4)


def fit_votes(patterns: dict[str, int], rounds: int = 200, share_good: float = 0.8, weight: float = 20.0) -> dict[str, float]:
    """Posterior probability of being good for each combination of votes.

    ``patterns`` counts the documents of each combination. For every rule,
    expectation-maximisation estimates how often it votes good, abstains and
    votes bad on good and on bad documents, and the share of good documents.
    The starting values count as ``weight`` documents, so that a rule that
    hardly ever votes keeps them.
    """
    if not patterns:
        return {}
    cast = np.array([["+0-".index(v) for v in p] for p in patterns])
    outcomes = np.eye(3)[cast]  # combination, rule, outcome
    count = np.array(list(patterns.values()), float)
    share, chances = share_good, np.array([[ON_GOOD] * cast.shape[1], [ON_BAD] * cast.shape[1]])
    start = chances.copy()
    for _ in range(rounds):
        fits = np.einsum("pro,cro->cp", outcomes, np.log(chances)) + np.log([[share], [1 - share]])
        good = 1 / (1 + np.exp(np.clip(fits[1] - fits[0], -500, 500)))
        classes = np.stack([count * good, count * (1 - good)])
        share = (classes[0].sum() + weight * share_good) / (count.sum() + weight)
        chances = (np.einsum("cp,pro->cro", classes, outcomes) + weight * start) / (classes.sum(1)[:, None, None] + weight)
    return dict(zip(patterns, good.tolist()))


def score_quality(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append the traits of each text, its ``votes`` and ``p_good``, the posterior probability of good quality.

    NULL, empty and wordless texts have zero traits and are judged by the
    same votes. Input columns with these names are replaced.
    """
    rules = rules or default_rules()
    traits = map_texts(docs, text_traits, TRAITS, text, keep).withColumn("votes", votes_of(rules))
    if keep is not None:
        traits = stored(traits, "quality")
        voted = traits
    else:  # texts pass through: count the votes alone instead of storing the texts again
        voted = map_texts(docs, text_traits, TRAITS, text, []).withColumn("votes", votes_of(rules))
    counts = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    posterior = fit_votes(counts)
    if not posterior:
        return traits.withColumn("p_good", F.lit(None).cast("double"))
    known = F.create_map(*(F.lit(x) for item in posterior.items() for x in item))
    return traits.withColumn("p_good", known[F.col("votes")])


def fails_outright() -> Column:
    """Too short to judge, or mostly repeating itself."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Traits and verdict for each of ``documents``: kept unless it fails outright or is more likely bad than good."""
    scored = score_quality(table(spark, data_dir, "documents"), keep=["doc_id"])
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails_outright().alias("base_failed"), (~fails_outright() & (F.col("p_good") >= threshold)).alias("kept"), "votes", "p_good",
    )
