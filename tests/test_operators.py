"""Smaller building blocks: null markers, the complete/rejected split, positional binding, JSON rows."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from hirelake.operators.aggregates import join_star, project, sort_by_keys, sort_by_metric, with_year_quarter
from hirelake.operators.cleaning import complete_rows, conform, normalize_nulls, rejected_rows
from hirelake.sources.json_docs import json_records
from hirelake.specs import DEPARTMENTS

LINES = [("1", "Sales"), (None, "Ghost"), ("2", "NA"), (" 3", "Ops "), ("4.0", "None"), ("x", "Junk"), ("1", "Sales")]


def test_complete_and_rejected_split_the_input(spark):
    df = spark.createDataFrame(LINES, "id string, department string")
    complete = complete_rows(df, ["id", "department"])
    rejected = rejected_rows(df, ["id", "department"])
    assert complete.count() + rejected.count() == df.count()
    assert Counter(map(tuple, complete.union(rejected).collect())) == Counter(map(tuple, df.collect()))
    assert sorted(r["department"] for r in rejected.collect()) == ["Ghost", "NA", "None"]


def test_normalize_nulls_only_touches_markers(spark):
    df = spark.createDataFrame(LINES, "id string, department string")
    got = [tuple(r) for r in normalize_nulls(df).collect()]
    assert got[2] == ("2", None) and got[3] == (" 3", "Ops ") and got[4] == ("4.0", None)


def test_conform_binds_by_position(spark):
    df = spark.createDataFrame(LINES, "a string, b string")
    got = [tuple(r) for r in conform(df, DEPARTMENTS).collect()]
    assert got[0] == (1, "Sales") and got[3] == (3, "Ops ") and got[4] == (4, "None") and got[5] == (None, "Junk")


def test_json_records_keep_order_and_nulls(spark):
    df = spark.createDataFrame([(1, None, "ñ")], "b int, a string, c string")
    assert [json.loads(r["json"]) for r in json_records(df, ["a", "b", "c"]).collect()] == [{"a": None, "b": 1, "c": "ñ"}]
    assert list(json.loads(json_records(df, ["c", "a"]).first()["json"])) == ["c", "a"]


def test_star_join_projection_and_sorts(spark):
    fact = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 9, 1)], "id int, d int, j int")
    dims = spark.createDataFrame([(1, "B"), (1, "B")], "id int, dn string")
    jobs = spark.createDataFrame([(1, "a"), (2, "Z")], "id int, jn string")
    joined = join_star(fact, [(dims, "d", "id"), (jobs, "j", "id")])
    assert joined.count() == 4
    named = project(joined, {"jn": "job", "dn": "department"})
    assert named.columns == ["job", "department"]
    assert [r["job"] for r in sort_by_keys(named, ["job"]).collect()] == ["Z", "Z", "a", "a"]
    counts = named.groupBy("job").count()
    assert [r["job"] for r in sort_by_metric(counts.union(spark.createDataFrame([("b", 2)], counts.schema)), "count", ["job"]).collect()] == ["Z", "a", "b"]


def test_year_and_quarter(spark):
    df = spark.createDataFrame([("2021-03-31 23:59:59",), ("2021-04-01 00:00:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t")
    )
    assert [(r["year"], r["quarter"]) for r in with_year_quarter(df, "t").collect()] == [(2021, 1), (2021, 2)]


def test_resent_files_are_found_without_pairing_every_copy(spark):
    from hirelake.operators.diagnostics import resent_files

    base = [(1, "1", "Ana"), (2, "2", None)]
    rows = []
    for i, name in enumerate(["a.csv", "a_resend.csv", "a_again.csv", "b.csv"]):
        for line_no, hid, nm in base:
            changed = "Bo" if name == "b.csv" and line_no == 2 else nm
            rows.append((name, line_no, f"2024-01-0{i + 1} 00:00:00", hid, changed))
    lines = spark.createDataFrame(rows, "src_file string, line_no bigint, landed_at string, id string, name string").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp_ntz")
    )
    got = sorted((r["src_file"], r["original_file"]) for r in resent_files(lines, ["id", "name"]).collect())
    assert got == [("a_again.csv", "a.csv"), ("a_resend.csv", "a.csv")]
