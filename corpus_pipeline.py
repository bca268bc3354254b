"""From raw documents to a training mix.

Each stage takes the documents that the one before it kept, as stored in
Parquet, and returns documents with the same columns: poor texts go, one of
each group of near duplicates stays, documents with benchmark passages go,
secrets are masked, and the sources are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.llm.decontamination import mark_contamination
from dedupkit.llm.mixing import mix_sources, take_copies
from dedupkit.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from dedupkit.llm.quality import fails_outright, score_quality
from dedupkit.llm.secret_scan import find_secrets, mask_secrets
from dedupkit.llm.texts import stored
from dedupkit.sources.tables import table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that fail outright or are more likely bad than good."""
    return score_quality(docs).where(~fails_outright() & (F.col("p_good") >= 0.5)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs, stored(near_duplicate_groups(docs), "pipeline"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return without_passages(docs, table(spark, data_dir, "benchmark"))


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without ``window`` consecutive words of a benchmark text.

    A shorter text, such as an answer of one word, also stands in documents
    that never saw the benchmark. It counts only together with another text.
    """
    words = F.trim(F.regexp_replace(F.lower("text"), r"[\x00-\x7F&&[^a-z0-9]]+", " "))
    kind = F.when(F.size(F.split(words, " ")) >= window, "long ").otherwise("short ")
    items = benchmark.select(F.concat(kind, F.sha2(words, 256)).alias("item_id"), "text").where(F.col("text").isNotNull())
    marked = mark_contamination(docs, items, window)
    found = F.exists("item_ids", lambda i: i.startswith("long ")) | (F.size("item_ids") > 1)
    return marked.where(~found).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    masked = mask_secrets(docs, find_secrets(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the target of its source asks for."""
    return take_copies(docs, mix_sources(docs))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
