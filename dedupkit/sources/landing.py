"""Reading landed JSON lines with a declared schema and a quarantine.

A line is good only if it parses as a JSON object and every present field
converts to its declared type. Anything else (truncated objects, non-JSON
text, a timestamp that is not one) is malformed and is kept, as received, in
a quarantine table instead of being read as NULLs or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from dedupkit.session import new_run_dir

CORRUPT = "_malformed_line"


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str, quarantine_path: str) -> DataFrame:
    """Good records of the JSON-lines files under ``path``, typed by ``schema``.

    Malformed lines are written to ``quarantine_path`` as one ``line`` column.
    Fields absent from a line are NULL and unknown fields are ignored.
    """
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    # Each line is parsed as the only element of an array: a second record or other text after the first cannot go unseen.
    wrapped = StructType([StructField("record", ArrayType(declared)), StructField(CORRUPT, StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    lines = spark.read.text(path).where(F.trim("value") != "")
    parsed_line = lines.select("value", F.from_json(F.concat(F.lit('{"record":['), "value", F.lit("]}")), wrapped, options).alias("parsed"))
    record = F.col("parsed.record")
    good = F.col(f"parsed.{CORRUPT}").isNull() & (F.size(record) == 1) & F.get(record, F.lit(0)).isNotNull()
    raw = parsed_line.select(F.when(good, F.get(record, F.lit(0))).alias("record"), F.when(F.coalesce(good, F.lit(False)), None).otherwise(F.col("value")).alias(CORRUPT)).select("record.*", CORRUPT)
    # Parsing happens once: the parsed rows are materialized before they are
    # split into good records and quarantined lines.
    parsed_path = new_run_dir(spark, "parsed-landing")
    raw.write.mode("errorifexists").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line")).write.mode("errorifexists").parquet(quarantine_path)
    return parsed.where(F.col(CORRUPT).isNull()).select(*[f.name for f in declared.fields])
