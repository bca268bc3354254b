"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size``
times. Walking through the source and adding up these expected copies from a
random offset on, a document is taken once for each integer passed. The
number of copies of any stretch of documents is therefore off by less than
one. Documents are walked in order of size, so the words taken are close to
the target too, not just the number of documents.

The running sum never needs a source in one task: documents are counted by
size and a hash bucket, the small table of counts is summed up, and positions
are numbered within each bucket only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dedupkit.llm.texts import stored
from dedupkit.sources.tables import table

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024


def share_out(sizes: dict, weights: dict, total: float, most: float = 2.0) -> dict:
    """Targets in proportion to the weights; none above ``most`` times its source's size, the excess shared anew."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), total, set(sizes)
    while open_:
        whole = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / whole >= most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else left * weights[s] / whole
        left -= sum(target[s] for s in full)
        open_ -= full or set(open_)
    return target


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), epochs: float = 1.5, most: float = 2.0, seed: int = 0, source: str = "source", text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """How often the mix takes each document.

    Sources in code-point order, NULL last, have the weights in turn; their
    targets sum to ``epochs`` times all words, with none above ``most`` times
    its source. Returns the id, ``row_key`` (hash of id and text), ``size`` in
    words, ``source_size``, ``target`` and ``copies`` (at most ``most``,
    rounded up) for every row. NULL, empty and wordless texts have size 0.
    The same rows and seed give the same mix in any order and partitioning;
    repeated rows are counted one by one. The table of sources is read to the
    driver: one row for each source.
    """
    sized = stored(
        docs.select(
            F.col(id_col), F.col(source).alias("source"), F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.col(id_col), F.col(text)).alias("row_key"),
        ),
        "mixing",
    ).withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.lit(BUCKETS)))
    counts = stored(sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")), "mixing")
    sizes = {r["source"]: r["words"] for r in counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    target = share_out(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)}, epochs * sum(sizes.values()), most)
    rate = docs.sparkSession.createDataFrame(
        [(s, int(sizes[s]), float(target[s]), target[s] / sizes[s] if sizes[s] else 0.0) for s in order],
        "source_b string, source_size bigint, target double, rate double",
    )
    # Documents before each bucket: first those of smaller sizes, then earlier buckets of the same size.
    smaller = counts.groupBy("source", "size").agg(F.sum("n").alias("n")).select(
        F.col("source").alias("source_s"), F.col("size").alias("size_s"),
        (F.sum("n").over(Window.partitionBy("source").orderBy("size")) - F.col("n")).alias("before_size"),
    )
    earlier = counts.select(
        F.col("source").alias("source_c"), F.col("size").alias("size_c"), F.col("bucket").alias("bucket_c"),
        (F.sum("n").over(Window.partitionBy("source", "size").orderBy("bucket")) - F.col("n")).alias("before_bucket"),
    )
    starts = earlier.join(smaller, F.col("source_c").eqNullSafe(F.col("source_s")) & (F.col("size_c") == F.col("size_s"))).select(
        "source_c", "size_c", "bucket_c", (F.col("before_size") + F.col("before_bucket")).alias("before")
    )
    numbered = sized.withColumn("at", F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy(F.xxhash64(F.lit(seed + 1), "row_key"), "row_key")))
    placed = numbered.join(
        starts, F.col("source").eqNullSafe(F.col("source_c")) & (F.col("size") == F.col("size_c")) & (F.col("bucket") == F.col("bucket_c"))
    ).join(rate, F.col("source").eqNullSafe(F.col("source_b")))
    offset = F.pmod(F.xxhash64(F.lit(seed + 2), "source"), F.lit(1 << 30)) / float(1 << 30)
    passed = lambda position: F.floor(offset + position * F.col("rate"))
    return placed.select(
        id_col, "row_key", "size", "source_size", "target",
        (passed(F.col("before") + F.col("at")) - passed(F.col("before") + F.col("at") - 1)).cast("int").alias("copies"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each of ``documents``."""
    return mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_copies(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of a mix made from them, each as often as it is taken."""
    # Repeated rows share a key: their copies are added up and dealt out over the rows again.
    copies = mix.groupBy(F.col("row_key").alias("key of row")).agg(F.sum("copies").alias("all copies"), F.count("*").alias("same rows"))
    row = F.row_number().over(Window.partitionBy("key of row").orderBy("key of row"))
    share = lambda n: F.floor(n * F.col("all copies") / F.col("same rows"))
    dealt = (
        docs.withColumn("key of row", F.xxhash64(F.col(id_col), F.col(text))).join(copies.where(F.col("all copies") > 0), "key of row")
        .withColumn("nth row", row).withColumn("own copies", (share(F.col("nth row")) - share(F.col("nth row") - 1)).cast("int"))
    )
    return dealt.where(F.col("own copies") > 0).withColumn("nth copy", F.explode(F.sequence(F.lit(1), F.col("own copies")))).select(*docs.columns)
