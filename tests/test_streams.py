"""What streams write: few landed files, and state that fits the cluster."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from matchlake.streaming import jobs, state


def test_a_dates_documents_land_together(spark, tmp_path):
    days = spark.range(0, 300, 1, 8).selectExpr("id", "timestamp '2024-01-01' + make_interval(0, 0, 0, cast(id % 3 as int)) AS landed_ts")
    jobs.land_documents(days, f"{tmp_path}/in")
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 3
    assert spark.read.parquet(f"{tmp_path}/in").agg(F.count_distinct("id")).first()[0] == 300


def test_state_has_few_partitions_and_the_session_keeps_its_own(spark, tmp_path, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.range(40).selectExpr("id % 10 AS k", "id AS v").write.parquet(f"{tmp_path}/in")
    rows = spark.readStream.schema("k long, v long").parquet(f"{tmp_path}/in")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    monkeypatch.setattr(jobs, "LEAST_STATE_PARTITIONS", 4)
    try:
        jobs.finish(state.keep_newest(rows, ["k"], [F.col("v")], f"{tmp_path}/checkpoint"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    held = [p for p in Path(f"{tmp_path}/checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(held) == min(60, max(4, 2 * spark.sparkContext.defaultParallelism))
    assert {r["v"] for r in state.read_newest(spark, f"{tmp_path}/checkpoint").collect()} == set(range(30, 40))
