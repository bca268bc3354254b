"""Scanning documents for leaked credentials, with DataFrame functions only.

Some secrets show by their form alone: assignments to a name such as
``password``, access identifiers with a known prefix, long hexadecimal
strings. Others are only suspicious in company. An endpoint, an account name
or a random-looking string is harmless by itself, but together they are a
working credential. Such weak parts are reported only when a complementary
part lies in the same scope, within ``SCOPE`` characters.

Parts are linked by an interval join over scopes: each looks up the kinds
present in its own and the neighbouring scope, of which the first and last
position are enough. No pairs are built, however many parts a text holds.

Finding and masking take time in proportion to the text, also where it holds
nothing but secrets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.llm.texts import stored
from dedupkit.sources.tables import table

#: Patterns of each kind, in the order in which spans at one position are listed.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
WEAK = {
    "account": r"""(?i:client_?id|access_?id|user_?name|user|login|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "random": r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}",
    "endpoint": r"""(?i:https?|ftp|jdbc:[a-z]+|mongodb|redis|postgres|amqp)://[^\x00-\x20"'<>]+""",
}
#: Kinds of which a weak part needs one nearby: what is secret for accounts and endpoints, and who or where for a secret.
COMPLEMENTS = {
    "account": ["random", "assign", "hex"], "random": ["account", "endpoint", "access"], "endpoint": ["random", "assign", "hex", "access"],
}
SCOPE = 200
MIN_ASSIGNED = 6
_SPAN = "array<struct<start:int,rank:int,stop:int,kind:string>>"
#: Matches handled together, and characters of a text that are cut out together.
MATCHES, CHARACTERS = 128, 1024


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def folded(items: Column, made: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Fold ``items`` in order, in blocks: an array with one struct of ``at`` and ``made`` for each block.

    ``step`` turns such a struct and an item into the next struct. ``at`` goes
    on from block to block and ``made`` starts anew as the given empty array,
    because every element added to an array copies the whole array.
    """
    def block_after(done: Column, block: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), made.alias("made"))
        return F.concat(done, F.array(F.aggregate(block, begin, step)))

    def all_blocks(xs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(xs), F.lit(1)), F.lit(MATCHES))
        blocks = F.transform(starts, lambda i: F.slice(xs, i, MATCHES))
        return F.aggregate(blocks, F.array(F.struct(F.lit(0).alias("at"), made.alias("made"))), block_after)

    return let(items, all_blocks)


def located(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches, with start and end in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    lengths = F.zip_with(gaps, found, lambda gap, match: F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("own"), match.alias("match")))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + x["own"]).alias("stop"), F.lit(kind).alias("kind")))
        if kind == "assign":
            span = F.when(F.char_length(F.regexp_extract(x["match"], pattern, 1)) >= MIN_ASSIGNED, span).otherwise(F.array().cast(_SPAN))
        return F.struct((start + x["own"]).alias("at"), F.concat(done["made"], span).alias("made"))

    nothing = F.array().cast(_SPAN)
    spans = F.flatten(F.transform(folded(lengths, nothing, step), lambda block: block["made"]))
    return F.when(text.rlike(pattern), spans).otherwise(nothing)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Spans of secrets in each document.

    Returns the id, ``row_key`` (hash of id and text), ``strong`` and
    ``linked`` for every row: sorted arrays of ``start``, ``rank``, ``stop``
    and ``kind``. ``linked`` holds the weak parts with a complementary part
    nearby. NULL and empty texts have none; repeated rows get equal spans.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kinds = [*STRONG, *WEAK]
    scanned = stored(
        docs.select(
            F.col(id_col), F.xxhash64(F.col(id_col), F.col(text)).alias("row_key"),
            F.array_sort(F.concat(*(located(body, p, k, kinds.index(k)) for k, p in STRONG.items()))).alias("strong"),
            F.array_sort(F.concat(*(located(body, p, k, kinds.index(k)) for k, p in WEAK.items()))).alias("weak"),
        ),
        "secrets",
    )
    parts = scanned.where(F.size("weak") > 0).select("row_key", F.explode(F.concat("weak", "strong")).alias("part")).distinct()
    present = (
        parts.select("row_key", "part.*", F.explode(F.sequence(F.floor(F.col("part.start") / scope), F.floor(F.col("part.stop") / scope))).alias("scope"))
        .groupBy("row_key", "scope", F.col("kind").alias("other")).agg(F.min("start").alias("first"), F.max("stop").alias("last"))
    )
    needs = F.create_map(*(x for k, v in COMPLEMENTS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    weak = parts.where(F.col("part.kind").isin(*WEAK)).select(
        "row_key", "part", needs[F.col("part.kind")].alias("needs"),
        F.explode(F.sequence(F.floor(F.col("part.start") / scope) - 1, F.floor(F.col("part.stop") / scope) + 1)).alias("scope"),
    )
    linked = (
        weak.join(present, ["row_key", "scope"])
        .where(F.array_contains("needs", F.col("other")) & (F.col("first") <= F.col("part.stop") + scope) & (F.col("last") >= F.col("part.start") - scope))
        .groupBy("row_key").agg(F.array_sort(F.collect_set("part")).alias("linked"))
    )
    return scanned.drop("weak").join(linked, "row_key", "left").select(
        id_col, "row_key", "strong", F.coalesce("linked", F.array().cast(_SPAN)).alias("linked")
    )


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each kind, and all spans, for each of ``documents``."""
    found = find_secrets(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, STRONG), F.sha2(as_text(F.col("strong")), 256).alias("base_sha256"),
        as_text(F.array_sort(F.concat("strong", "linked"))).alias("spans"),
    )


def mask_secrets(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every span of ``found`` replaced by ``mask``; overlapping spans become one."""
    spans = F.array_sort(F.concat("strong", "linked"))
    marked = found.where(F.size(spans) > 0).select(F.col("row_key").alias("key of row"), spans.alias("secret spans")).dropDuplicates(["key of row"])

    def without_secrets(pieces: Column) -> Column:
        def cut(start: Column, stop: Column) -> Column:
            first, last = (F.floor(at / CHARACTERS).cast("int") for at in (start, stop))
            return F.substring(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), start - first * CHARACTERS + 1, stop - start)

        def step(done: Column, s: Column) -> Column:
            before = F.when(s["start"] >= done["at"], F.array(cut(done["at"], s["start"]), F.lit(mask))).otherwise(F.array().cast("array<string>"))
            return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), F.concat(done["made"], before).alias("made"))

        def joined(blocks: Column) -> Column:
            kept = F.array_join(F.flatten(F.transform(blocks, lambda block: block["made"])), "")
            return F.concat(kept, cut(F.element_at(blocks, -1)["at"], F.char_length(F.col(text))))

        return let(folded(F.col("secret spans"), F.array().cast("array<string>"), step), joined)

    masked = let(F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{CHARACTERS}}}"), F.lit(0)), without_secrets)
    keyed = docs.withColumn("key of row", F.xxhash64(F.col(id_col), F.col(text))).join(marked, "key of row", "left")
    return keyed.withColumn(text, F.when(F.col("secret spans").isNull(), F.col(text)).otherwise(masked)).select(*docs.columns)
