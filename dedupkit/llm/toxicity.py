"""Toxicity scores from a chain of linear classifiers.

Labelled categories are predicted one after the other. Each classifier sees
the words of a text and the probabilities of the categories before it, so it
can use how categories go together. While training, those probabilities come
from models that did not see the text (out-of-fold predictions); otherwise
later classifiers would rely on them more than they deserve.

Training takes a bounded sample of labelled texts. Words reach the driver as
hashed numbers only. All texts are scored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.llm.decontamination import NORMAL
from dedupkit.llm.texts import hashed_words, map_texts
from dedupkit.sources.tables import table

WORD_BITS = 18
TRAINING_TEXTS = 8000
FOLDS = 3


def word_features(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct words of each text as hashed numbers."""
    hashes, first = hashed_words([t.translate(NORMAL) for t in texts])
    words = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)
    return [np.unique(words[a:b]) for a, b in zip(first, first[1:])]


class LinearModel:
    """Logistic regression on the words of a text and a few dense inputs."""

    def __init__(self, rounds: int = 150, rate: float = 0.15, shrink: float = 1e-4, smooth: float = 5.0):
        self.rounds, self.rate, self.shrink, self.smooth = rounds, rate, shrink, smooth

    def fit(self, words: list[np.ndarray], dense: np.ndarray, truth: np.ndarray) -> LinearModel:
        flat = np.concatenate([*words, np.zeros(0, np.int32)])
        row = np.repeat(np.arange(len(words)), [len(w) for w in words])
        used, column = np.unique(flat, return_inverse=True)
        # Words of a single text cannot tell texts apart.
        often = np.bincount(column, minlength=len(used)) > 1
        flat_ok = often[column]
        row, column = row[flat_ok], (np.cumsum(often) - 1)[column[flat_ok]]
        # Words start from, and count by, how much more often they stand in one class than in the other.
        share = float(truth.mean()) if len(truth) else 0.5
        seen, hits = np.bincount(column, minlength=int(often.sum())), np.bincount(column, truth[row], int(often.sum()))
        lean = np.log((hits + self.smooth * share + 1e-9) / ((seen + self.smooth) * share + 1e-9)) - np.log((seen - hits + self.smooth * (1 - share) + 1e-9) / ((seen + self.smooth) * (1 - share) + 1e-9))
        strength = lean[column]
        weights = np.zeros(int(often.sum()) + dense.shape[1] + 1)
        mean, square, n_words = np.zeros_like(weights), np.zeros_like(weights), int(often.sum())
        for step in range(1, self.rounds + 1 if len(words) else 1):
            score = np.bincount(row, weights[column] * strength, len(words)) + dense @ weights[n_words:-1] + weights[-1]
            error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - truth) / len(words)
            slope = np.concatenate([np.bincount(column, error[row] * strength, n_words), dense.T @ error, [error.sum()]])
            slope[:-1] += self.shrink * weights[:-1]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            weights -= self.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.words = np.zeros(1 << WORD_BITS, np.float32)
        self.words[used[often]] = weights[:n_words] * lean
        self.dense, self.bias = weights[n_words:-1], weights[-1]
        return self

    def predict(self, words: list[np.ndarray], dense: np.ndarray) -> np.ndarray:
        score = np.array([self.words[w].sum() for w in words]) + dense @ self.dense + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def fit_chain(words: list[np.ndarray], truth: np.ndarray, folds: int = FOLDS) -> list[LinearModel]:
    """One model for each column of ``truth``; later ones also get the earlier categories' probabilities."""
    models, dense, fold = [], np.zeros((len(words), 0)), np.arange(len(words)) % folds
    for k in range(truth.shape[1]):
        models.append(LinearModel().fit(words, dense, truth[:, k]))
        if k + 1 < truth.shape[1]:
            unseen = np.zeros(len(words))
            for f in range(folds):
                inside, outside = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                part = LinearModel().fit([words[i] for i in inside], dense[inside], truth[inside, k])
                unseen[outside] = part.predict([words[i] for i in outside], dense[outside])
            dense = np.column_stack([dense, unseen])
    return models


def chain_probabilities(models: list[LinearModel], words: list[np.ndarray]) -> np.ndarray:
    dense = np.zeros((len(words), 0))
    for model in models:
        dense = np.column_stack([dense, model.predict(words, dense)])
    return dense


def score_categories(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text: str = "text", keep: list[str] | None = None, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Append ``probabilities``, one for each of the ``categories`` in their order.

    ``labels`` has the id and a 0/1 column for each category; rows with a NULL
    are left out. The chain is trained on ``training_texts`` labelled texts,
    the first by a hash of their id. Without labelled texts every probability
    is 0.5. NULL and empty texts are scored as texts without words.
    """
    labelled = labels.select(F.col(id_col).alias("labelled id"), *(F.col(c).cast("double").alias(f"is {i}") for i, c in enumerate(categories)))
    sample = labelled.dropna().dropDuplicates(["labelled id"]).orderBy(F.xxhash64("labelled id"), "labelled id").limit(training_texts)
    rows = map_texts(docs.join(F.broadcast(sample), F.col(id_col) == F.col("labelled id")), lambda texts: [word_features(texts)], "words array<int>", text, ["labelled id", *(f"is {i}" for i in range(len(categories)))])
    found = sorted(rows.collect(), key=lambda r: (r["labelled id"], r["words"]))
    words = [np.array(r["words"], np.int32) for r in found]
    models = docs.sparkSession.sparkContext.broadcast(fit_chain(words, np.array([r[1:-1] for r in found], float).reshape(len(found), len(categories))))
    return map_texts(docs, lambda texts: [list(chain_probabilities(models.value, word_features(texts)))], "probabilities array<double>", text, keep)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of junk and of toxicity for each of ``documents``, and whether it counts as toxic."""
    labels = table(spark, data_dir, "labels").withColumn("junk", 1 - F.col("quality"))
    scored = score_categories(table(spark, data_dir, "documents"), labels, ["junk", "toxic"], keep=["doc_id"])
    p = F.col("probabilities")
    return scored.select("doc_id", p[0].alias("p_junk"), p[1].alias("p_toxic"), (p[1] >= 0.5).alias("toxic"))
