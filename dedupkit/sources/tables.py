"""Declared schemas of the feeds and a reader that never infers.

Raw feeds are read with their declared schema, so a file with a drifted or
missing column fails loudly or reads as NULL by name instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column lists of the raw feeds, in their stored order.
USER_ACTIONS_DDL = (
    "action_id bigint, batch_id string, user_id bigint, site_id bigint, action string, page_url string, "
    "event_ts timestamp, received_ts timestamp, amount decimal(12,2), currency string, tags array<string>, "
    "device struct<os:string,app_version:string>"
)
ACCOUNT_VERSIONS_DDL = (
    "account_id bigint, change_id bigint, version bigint, updated_ts timestamp, email string, phone string, "
    "display_name string, country string, plan string, balance decimal(18,2), is_deleted boolean, "
    "merged_into bigint, source string"
)
ACCOUNT_SNAPSHOT_DDL = ACCOUNT_VERSIONS_DDL.rsplit(", source string", 1)[0]
DEVICE_STATUS_DDL = (
    "report_id bigint, device_id bigint, seq bigint, reported_ts timestamp, received_ts timestamp, status string, "
    "firmware string, battery_pct smallint, temperature_c double, site_id bigint"
)
COUNTER_BLOCKS_DDL = "block_name string, site_id bigint, day date, path string, hits bigint, bytes bigint, revenue decimal(18,2)"
DELIVERY_BATCHES_DDL = (
    "batch_id string, attempt int, producer string, opened_ts timestamp, closed_ts timestamp, status string, declared_rows bigint"
)
BATCH_MANIFESTS_DDL = "manifest_id bigint, batch_id string, issued_ts timestamp, sent_rows bigint, crc_total bigint"
EVENTS_DDL = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"

SCHEMAS = {
    "user_actions": USER_ACTIONS_DDL,
    "account_versions": ACCOUNT_VERSIONS_DDL,
    "account_snapshot": ACCOUNT_SNAPSHOT_DDL,
    "device_status": DEVICE_STATUS_DDL,
    "counter_blocks": COUNTER_BLOCKS_DDL,
    "delivery_batches": DELIVERY_BATCHES_DDL,
    "batch_manifests": BATCH_MANIFESTS_DDL,
    "events": EVENTS_DDL,
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Load Parquet, ORC, CSV or JSON input, with a declared schema when given."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``data_dir`` as ``<name>.parquet``.

    Feeds with a declared schema are read with it; other tables use the
    schema stored in their files.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return spark.read.parquet(path)
