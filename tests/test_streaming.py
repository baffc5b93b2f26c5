"""Streaming jobs end where their batch counterparts end, across restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from hirelake.plans import reports
from hirelake.sources.warehouse import fresh_warehouse
from hirelake.specs import HIRED_EMPLOYEES
from hirelake.streaming.file_load import run_file_load_until_caught_up
from hirelake.streaming.quarter_counts import QUARTERLY_COUNTS, start_quarter_counts


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_file_stream_loads_each_file_once_beside_batch_loads(spark, scratch):
    landing = Path(scratch.replace("file:", "")) / "landing"
    landing.mkdir(parents=True)
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    args = (spark, wh, f"{landing}/*.csv", f"{scratch}/zones", f"{scratch}/checkpoint")
    (landing / "hired_employees_1.csv").write_text("1,Ana,2021-01-15T09:00:00Z,1,1\n2,NA,2021-01-15,1,1\n")
    run_file_load_until_caught_up(*args)
    wh.append(HIRED_EMPLOYEES, spark.createDataFrame([(9, "Di", dt.datetime(2021, 1, 1), 1, 1)], HIRED_EMPLOYEES.schema))
    # A restart after more files land: the first file is not loaded again; a re-sent copy is.
    (landing / "hired_employees_2.csv").write_text("3,Bo,2021-02-01,2,1\n4,Cy,2021-02-30,2,1\n")
    (landing / "hired_employees_1_resend.csv").write_text("1,Ana,2021-01-15T09:00:00Z,1,1\n")
    run_file_load_until_caught_up(*args)
    run_file_load_until_caught_up(*args)
    assert sorted(r["id"] for r in wh.table("hired_employees").collect()) == [1, 1, 3, 9]
    rejects = spark.read.option("header", "true").option("sep", "|").csv(f"{scratch}/zones/*/rejects/hired_employees")
    assert sorted(r["id"] for r in rejects.collect()) == ["2", "4"]


def test_a_repeated_micro_batch_adds_nothing(spark, scratch):
    root = Path(scratch.replace("file:", ""))
    (root / "landing").mkdir(parents=True)
    (root / "landing" / "hires.csv").write_text("1,Ana,2021-01-15T09:00:00Z,1,1\n")
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    args = (spark, wh, f"{scratch}/landing/*.csv", f"{scratch}/zones", f"{scratch}/checkpoint")
    run_file_load_until_caught_up(*args)
    # Without its commit mark the micro-batch counts as unfinished, as after a crash between append and commit.
    for mark in (root / "checkpoint" / "commits").iterdir():
        mark.unlink()
    run_file_load_until_caught_up(*args)
    assert [r["id"] for r in wh.table("hired_employees").collect()] == [1]


def test_quarter_counts_stream_matches_batch(spark, scratch):
    schema = "id bigint, name string, fecha timestamp_ntz, departament_id int, job_id int"
    t = dt.datetime
    waves = [
        [(1, "a", t(2023, 5, 1), 1, 1), (2, "b", t(2023, 11, 1), 1, 2)],
        [(3, "c", t(2019, 1, 1), 2, 1), (4, "d", t(2023, 5, 2), 1, 1), (5, "e", t(2020, 3, 3), 9, 1)],
    ]
    deps = spark.createDataFrame([(1, "Sales"), (2, "Sales"), (2, "Sales")], "id int, departament string")
    jobs = spark.createDataFrame([(1, "Analyst"), (2, "Clerk")], "id int, job string")
    everything = spark.createDataFrame([r for w in waves for r in w], schema)
    expected = reports.hires_by_quarter_all_years(everything, deps, jobs)
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    # Each wave lands, then the stream restarts from the same checkpoint and catches up.
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, schema).write.parquet(f"{scratch}/landing/wave-{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")
        start_quarter_counts(spark, stream, deps, jobs, wh, f"{scratch}/checkpoint").awaitTermination()
    assert _sorted(wh.table(QUARTERLY_COUNTS.name)) == _sorted(expected)
