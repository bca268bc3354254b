"""Jobs over the general-purpose tables: events, order lines, orders and documents.

``events`` has a unique ``event_id`` and a time-zone-less ``ts``; order line
keys ``(l_orderkey, l_linenumber)`` repeat; ``documents`` hold exact copies
of texts and copies that differ only in case and white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.operators import aggregates as agg
from dedupkit.operators import rows
from dedupkit.plans.common import write_result
from dedupkit.sources.tables import table

EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]
ORDER_LINE_KEY = ["l_orderkey", "l_linenumber"]


def event_newest() -> list[F.Column]:
    """Latest ts, then highest event_id; full ties broken by highest value, then greatest props."""
    return [
        F.col("ts").desc_nulls_last(), F.col("event_id").desc(),
        F.col("value").desc_nulls_last(), F.col("props").desc_nulls_last(),
    ]


def event_oldest() -> list[F.Column]:
    """Earliest ts, then lowest event_id; full ties broken by lowest value, then smallest props."""
    return [
        F.col("ts").asc_nulls_last(), F.col("event_id").asc(),
        F.col("value").asc_nulls_last(), F.col("props").asc_nulls_last(),
    ]


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table, read with its declared schema."""
    return table(spark, data_dir, "events")


# ---------------------------------------------------------------- events


def latest_event_per_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest event of each event type, all columns unchanged."""
    return rows.keep_top(events(spark, data_dir), ["user_id", "event_type"], event_newest())


def events_once_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first event per user and event type in each day of ``ts``."""
    df = events(spark, data_dir).withColumn("day_start", F.col("ts").cast("date").cast("timestamp_ntz"))
    return rows.keep_top(df, ["user_id", "event_type", "day_start"], event_oldest())


def event_type_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, events whose type differs from the user's previous event."""
    df = events(spark, data_dir)
    order = [F.col("ts").asc_nulls_last(), F.col("event_id").asc()]
    day = F.col("ts").cast("date")
    return rows.drop_repeats(df, ["user_id"], order, ["event_type"], split=day).select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- order lines


def lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order line table."""
    return table(spark, data_dir, "lineitem")


def distinct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order line keys."""
    return rows.distinct_rows(lineitem(spark, data_dir), ORDER_LINE_KEY)


def duplicate_order_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order line keys occurring in two or more rows, with their counts."""
    return agg.duplicate_groups(lineitem(spark, data_dir), ORDER_LINE_KEY, "copies")


def order_line_quantity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated order line keys merged: exact total quantity (2 decimals) and line count."""
    qty = F.round(F.col("l_quantity"), 2).cast("decimal(38,2)")
    return agg.merge_duplicates(
        lineitem(spark, data_dir),
        ORDER_LINE_KEY,
        {"total_quantity": F.sum(qty).cast("decimal(38,2)"), "lines": F.count(F.lit(1))},
    )


def approx_distinct_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct order keys (HyperLogLog++, 2% relative error)."""
    return agg.approx_distinct_count(lineitem(spark, data_dir), [], "l_orderkey", 0.02, "estimated_orders")


def order_key_sketches_by_flag(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store an HLL sketch of order keys per return flag, then merge them all."""
    stored = write_result(agg.distinct_sketch(lineitem(spark, data_dir), ["l_returnflag"], "l_orderkey", lg_k=14), "order_key_sketches", out)
    return agg.merge_sketches(stored, [], estimate_col="estimated_orders")


# ---------------------------------------------------------------- orders


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table."""
    return table(spark, data_dir, "orders")


def customers_by_status_priority_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers by status and priority, with status subtotals and a total."""
    out = agg.distinct_count(orders(spark, data_dir), ["o_orderstatus", "o_orderpriority"], ["o_custkey"], rollup=True, count_col="customers")
    return out.select("level", "o_orderstatus", "o_orderpriority", "customers")


def customers_by_priority_bitmaps(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store exact customer bitmaps per priority and status, then merge them per priority."""
    stored = write_result(
        agg.distinct_bitmap(orders(spark, data_dir), ["o_orderpriority", "o_orderstatus"], "o_custkey"), "customer_bitmaps", out
    )
    return agg.merge_bitmaps(stored, ["o_orderpriority"], count_col="customers")


def order_statuses_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order statuses of every customer, sorted and joined with commas."""
    lists = agg.distinct_values(orders(spark, data_dir), ["o_custkey"], "o_orderstatus", "statuses")
    return lists.select("o_custkey", F.array_join("statuses", ",").alias("statuses"))


# ---------------------------------------------------------------- documents


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table."""
    return table(spark, data_dir, "documents")


def unique_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per identical text, the one with the lowest id."""
    return rows.dedup_by_content(documents(spark, data_dir), "text", [F.col("doc_id").asc()])


def unique_documents_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per text ignoring case and white space, the one with the lowest id."""
    return rows.dedup_by_content(documents(spark, data_dir), "text", [F.col("doc_id").asc()], normalize=True)
