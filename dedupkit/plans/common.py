"""Writing the results of jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dedupkit.session import new_run_dir


def write_result(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (default: a fresh folder under the work folder) and read it back.

    Returning the stored table rather than the plan means later actions on
    the result reread the files instead of recomputing the job.
    """
    target = path or new_run_dir(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)
