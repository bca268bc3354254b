"""Jobs over device status reports (``device_status``).

Reports are delivered at least once and partly late; copies of a report id
are identical. Report order within a device is ``reported_ts``, then the
device counter ``seq``, then ``report_id``. One gateway device sends a large
share of all reports, so per-device sequence jobs split each device's
timeline into hourly buckets and stitch the bucket edges back together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.functions.time import utc_hour_start
from dedupkit.operators import rows
from dedupkit.sources.tables import table

DEVICE_COLUMNS = [
    "report_id", "device_id", "seq", "reported_ts", "received_ts", "status",
    "firmware", "battery_pct", "temperature_c", "site_id",
]


def newest() -> list[F.Column]:
    """Latest report time, then highest device counter, then highest report id."""
    return [F.col("reported_ts").desc(), F.col("seq").desc(), F.col("report_id").desc()]


def oldest() -> list[F.Column]:
    """Report order within a device: report time, device counter, report id."""
    return [F.col("reported_ts").asc(), F.col("seq").asc(), F.col("report_id").asc()]


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device status reports, read with their declared schema."""
    return table(spark, data_dir, "device_status")


def unique_reports(df: DataFrame) -> DataFrame:
    """One row per report id; copies of a report are identical."""
    return df.dropDuplicates(["report_id"])


def current_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest report of every device, however late it arrived."""
    return rows.keep_top(reports(spark, data_dir), ["device_id"], newest())


def device_readings_per_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first report per device in each 15-minute bucket of report time."""
    first = rows.dedup_in_bucket(reports(spark, data_dir), ["device_id"], oldest(), "reported_ts", "15 minutes")
    return first.select("device_id", "bucket_start", "report_id", "status", "battery_pct", "temperature_c")


def status_changes(df: DataFrame) -> DataFrame:
    """The reports of ``df`` whose status differs from the device's previous report."""
    changes = rows.drop_repeats(
        unique_reports(df), ["device_id"], oldest(), ["status"], split=utc_hour_start("reported_ts"), previous_col="previous_status"
    )
    return changes.select("device_id", "report_id", "reported_ts", "status", "previous_status")


def device_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose status differs from the device's previous report."""
    return status_changes(reports(spark, data_dir))


def device_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each device spent in each status, from consecutive reports."""
    df = unique_reports(reports(spark, data_dir))
    with_next = rows.with_neighbor(
        df, ["device_id"], oldest(), F.col("reported_ts"), "next_ts", split=utc_hour_start("reported_ts"), direction="next"
    )
    intervals = with_next.where(F.col("next_ts").isNotNull())
    # Whole microseconds are summed exactly, then converted once, so the total
    # does not depend on the order in which partial sums are combined.
    micros = F.unix_micros("next_ts") - F.unix_micros("reported_ts")
    return intervals.groupBy("device_id", "status").agg(
        (F.sum(micros) / F.lit(1_000_000.0)).alias("seconds"),
        F.count(F.lit(1)).alias("intervals"),
    )
