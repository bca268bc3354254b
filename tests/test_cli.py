"""The command line runs any batch job by name."""

from __future__ import annotations

import os
import tempfile

from dedupkit import cli


def test_cli_lists_jobs_and_writes_a_result(spark, tables_root):
    names = cli.jobs()
    assert {"clean_actions", "current_accounts", "merge_counter_blocks", "latest_event_per_user_type"} <= set(names)
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert cli.main(["distinct_order_lines", os.path.join(tables_root, "sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 45832


def test_cli_runs_a_stream_and_resumes(spark):
    from dedupkit.plans import streams

    base = tempfile.mkdtemp(prefix="cli-stream-")
    landing, out, ck = (os.path.join(base, p) for p in ("landing", "out", "ck"))
    rows = [(1, 7, 1, "2026-03-01 10:00:00", "online"), (1, 7, 1, "2026-03-01 10:00:00", "online"), (2, 7, 2, "2026-03-01 10:05:00", "idle")]
    df = spark.createDataFrame(rows, "report_id long, device_id long, seq long, ts string, status string").selectExpr(
        "report_id", "device_id", "seq", "cast(ts as timestamp) as reported_ts", "cast(ts as timestamp) as received_ts",
        "status", "cast(null as string) as firmware", "cast(null as smallint) as battery_pct",
        "cast(null as double) as temperature_c", "1L as site_id",
    )
    df.limit(2).write.parquet(landing)
    args = ["run_dedup_device_reports", landing, "--out", out, "--checkpoint", ck]
    assert cli.main(args) == 0
    df.where("report_id = 2").write.mode("append").parquet(landing)
    assert cli.main(args) == 0
    assert sorted(r["report_id"] for r in streams.file_sink_result(spark, out).collect()) == [1, 2]
