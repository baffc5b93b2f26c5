"""Tables that keep changing: whole files, corrected files, streams, stored reports, key checks, compaction, increments."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hirelake.operators import audit
from hirelake.operators.snapshot import record_schema
from hirelake.plans import backup, current_reports, load, reports
from hirelake.plans.key_index import KeyIndex
from hirelake.plans.load import REJECT, Zones, load_lines, merge_lines, repair_duplicates
from hirelake.plans.whole_files import load_deliveries, load_whole_files
from hirelake.sources import landed
from hirelake.sources.increments import IncrementStore
from hirelake.sources.snapshots import SnapshotStore
from hirelake.sources.warehouse import SOURCE, fresh_warehouse, in_files_of_year
from hirelake.specs import HIRED_EMPLOYEES
from hirelake.streaming.file_load import run_file_load_until_caught_up
from tests.conftest import rows

NAMES = HIRED_EMPLOYEES.file_names
LINES = "src_file string, landed_at timestamp_ntz, line_no long, id string, name string, datetime string, deparment_id string, job_id string"
HIRES = "id bigint, name string, fecha timestamp_ntz, departament_id int, job_id int"


def _lines(spark, *files):
    """Landed lines of ``(file, month, [(id, name, department), ...])``; the month dates the file and its hires."""
    out = []
    for name, month, people in files:
        day = dt.datetime(2021, month, 1)
        out += [(name, day, i + 1, str(a), b, f"2021-{month:02d}-01", str(c), "1") for i, (a, b, c) in enumerate(people)]
    return spark.createDataFrame(out, LINES)


@pytest.mark.parametrize("piece_lines", [2, 100_000])
def test_records_with_line_breaks_read_like_a_csv_reader_reads_them(spark, monkeypatch, piece_lines):
    monkeypatch.setattr(landed, "PIECE_LINES", piece_lines)
    rng = random.Random(3)
    files = []
    for n, end in enumerate(["\n", "\r\n", "\n"]):
        out = io.StringIO(newline="")
        writer = csv.writer(out, lineterminator=end)
        for i in range(40):
            name = "".join(rng.choice(["a", "é", ",", '"', "\n", "\r\n", " ", "|"]) for _ in range(rng.randint(1, 9)))
            writer.writerow([i, name, "2021-01-01", 1, 1][: rng.choice([3, 5, 5, 5])])
        files.append((f"{n}.csv", out.getvalue() + end))
    found = landed.parse_landed_texts(spark.createDataFrame(files, "src_file string, content string"), NAMES)
    expected = [
        (name, *(record + [None] * 5)[:5]) for name, text in files for record in csv.reader(io.StringIO(text, newline="")) if record
    ]
    assert Counter(map(tuple, found.select("src_file", *NAMES).collect())) == Counter(expected)


def test_one_file_with_line_breaks_is_read_by_many_tasks(spark, scratch):
    folder = Path(scratch.replace("file:", ""))
    folder.mkdir(parents=True)
    people = [f'{i},"Ana\n{"x" * (i % 50)}, Bo",2021-01-01,1,1\n' for i in range(400)]
    (folder / "hires.csv").write_text("".join(people))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 8
        found = landed.read_landed(spark, str(folder), NAMES).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [(r["line_no"], r["id"], r["name"]) for r in found] == [(2 * i + 1, str(i), f'Ana\n{"x" * (i % 50)}, Bo') for i in range(400)]


def test_a_quote_that_never_closes_hides_no_other_record(spark):
    text = '1,Ana,2021-01-01,1,1\n2,"Bo,2021-01-01,1,1\n3,Cy,2021-01-01,1,1\n4,Di,2021-01-01,1,1'
    found = landed.parse_landed_texts(spark.createDataFrame([("a.csv", text)], "src_file string, content string"), NAMES)
    assert {"1", "3", "4"} <= {r["id"] for r in found.collect()}


def test_a_file_with_a_bad_record_is_refused_whole(spark, scratch):
    texts = [
        ("good.csv", '1,"Ana\nMaria",2021-01-01,1,1\n2,NA,2021-01-01,1,1\n'),
        ("bad.csv", "3,Bo,2021-01-01,1,1\n4,Cy,2021-02-30,1,1\n5,,2021-01-01,1,1\n"),
    ]
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    records = landed.parse_landed_texts(spark.createDataFrame(texts, "src_file string, content string"), NAMES)
    report = load_whole_files(spark, wh, HIRED_EMPLOYEES, records, Zones(f"{scratch}/zones"))
    assert set(rows(report)) == {("good.csv", False, 2, 1, 0), ("bad.csv", True, 3, 1, 1)}
    assert [r["name"] for r in wh.table("hired_employees").collect()] == ["Ana\nMaria"]
    rejects = spark.read.option("header", "true").option("sep", "|").csv(f"{scratch}/zones/rejects/hired_employees")
    assert [r["id"] for r in rejects.collect()] == ["2"]


def test_stored_reports_follow_every_change(spark, scratch):
    wh = fresh_warehouse(spark, f"{scratch}/wh", current_reports.REPORT_SUMMARIES)
    departments = spark.createDataFrame([(1, "Sales"), (2, "Sales"), (3, "Law"), (3, "Law")], "id int, departament string")
    jobs = spark.createDataFrame([(1, "Clerk")], "id int, job string")
    landing = Path(scratch.replace("file:", "")) / "landing"
    landing.mkdir(parents=True)

    def land(name, text):
        (landing / name).write_text(text)
        run_file_load_until_caught_up(spark, wh, f"{landing}/*.csv", f"{scratch}/zones", f"{scratch}/checkpoint")

    first = _lines(spark, ("a.csv", 1, [(1, "Ana", 1), (2, "Bo", 2), (2, "Bo", 2)]), ("b.csv", 5, [(3, "Cy", 3), (4, "Di", 9)]))
    corrected = _lines(spark, ("c.csv", 8, [(1, "Ana", 3), (6, "Flo", 3)]))
    restored = spark.createDataFrame([(1, "Ana", "2021-01-01 00:00:00", 3, 1)], "id int, name string, fecha string, departament_id int, job_id int")
    changes = [
        lambda: load_lines(spark, wh, HIRED_EMPLOYEES, first, Zones(f"{scratch}/z1"), REJECT, batch="one"),
        lambda: load_lines(spark, wh, HIRED_EMPLOYEES, first, Zones(f"{scratch}/z1"), REJECT, batch="one"),
        lambda: land("d.csv", '7,"Gus\nII",2021-11-01,1,1\n8,Ida,2021-11-01,1,1\n8,Ida,2021-11-02,1,1\n'),
        lambda: merge_lines(spark, wh, HIRED_EMPLOYEES, corrected, Zones(f"{scratch}/z2")),
        # Loaded again after its rows came into a new version: nothing is added twice.
        lambda: load_lines(spark, wh, HIRED_EMPLOYEES, first, Zones(f"{scratch}/z1"), REJECT, batch="one"),
        lambda: land("e.csv", "9,Jo,2021-02-01,2,1\n"),
        lambda: repair_duplicates(wh, HIRED_EMPLOYEES, f"{scratch}/undecided"),
        lambda: wh.compact(HIRED_EMPLOYEES),
        lambda: backup.restore_tables(wh, {"hired_employees": restored}, ["hired_employees"]),
        lambda: land("f.csv", "10,Kim,2021-03-01,3,1\n"),
    ]
    sizes = []
    for change in changes:
        change()
        hires = wh.table("hired_employees")
        sizes.append(hires.count())
        assert rows(current_reports.hires_by_quarter(wh, departments, jobs)) == rows(reports.hires_by_quarter(hires, departments, jobs))
        assert rows(current_reports.departments_above_mean(wh, departments)) == rows(reports.departments_above_mean(hires, departments))
    assert sizes == [5, 5, 8, 9, 9, 10, 7, 7, 1, 2]


def test_an_append_is_checked_against_the_key_index(spark, scratch):
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    day = dt.datetime(2021, 1, 1)
    given = spark.createDataFrame([(1, "Ana", day, 1, 1), (1, "Ana", day, 1, 1), (2, None, day, 1, 1)], HIRES)
    wh.replace(HIRED_EMPLOYEES, given)
    index = KeyIndex(wh, HIRED_EMPLOYEES, buckets=4)
    before = audit.constraint_audit([(given, HIRED_EMPLOYEES)])
    batches = {
        "one": [(1, "Ana", day, 1, 1, "a"), (5, "Bo", day, None, 1, "b"), (5, "Cy", day, 1, 1, "a")],
        "two": [(5, "Di", day, 1, 1, "c"), (6, "Ed", day, 1, 1, "c"), (6, "Ed", day, 1, 1, "c")],
    }
    expected = {"one": {("a", 2, 1), ("b", 1, 1)}, "two": {("c", 3, 2)}}
    for name, people in batches.items():
        batch = spark.createDataFrame(people, HIRES + ", file string")
        index.ensure_current()
        wh.append(HIRED_EMPLOYEES, batch, name)
        for _ in range(2):
            # The second time stands for a load that is done again.
            breaches = index.add(batch, name, ["file"])
            assert set(rows(breaches)) == expected[name]
        before = audit.audit_after_append(before, batch.drop("file"), HIRED_EMPLOYEES, sum(r["n_breaches"] for r in breaches.collect()))
        assert set(rows(before)) == set(rows(audit.constraint_audit([(wh.table("hired_employees"), HIRED_EMPLOYEES)])))
    wh.replace(HIRED_EMPLOYEES, given)
    index.ensure_current()
    assert index.unseen(spark.createDataFrame([(2,), (5,)], "key long"), "three").collect()[0][0] == 5


def test_only_the_batch_is_shuffled_for_the_key_check(spark, scratch):
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    wh.replace(HIRED_EMPLOYEES, spark.createDataFrame([(i, "x", dt.datetime(2021, 1, 1), 1, 1) for i in range(50)], HIRES))
    index = KeyIndex(wh, HIRED_EMPLOYEES, buckets=4)
    index.ensure_current()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = index.unseen(spark.range(40, 60).withColumnRenamed("id", "key"), "new")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def _files_read(df) -> int:
    """How many files the scan of a collected query opened."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.metrics().contains("numFiles"):
            return node.metrics().apply("numFiles").value()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    raise AssertionError("no scan")


def test_a_compacted_table_opens_only_the_files_of_the_year(spark, scratch):
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    people = [(i, f"p{i % 7}", dt.datetime(2019 + i % 4, 1 + i % 12, 1, 0, 0, 0, i), 1, 1) for i in range(200)] + [(1, "x", None, 1, 1)]
    for start in range(0, 201, 20):
        wh.append(HIRED_EMPLOYEES, spark.createDataFrame(people[start : start + 20], HIRES).repartition(2))
    before, many = Counter(rows(wh.table("hired_employees"))), _files_read(wh.table("hired_employees"))
    wh.compact(HIRED_EMPLOYEES)
    table, whole = wh.table("hired_employees"), _files_read(wh.table("hired_employees"))
    assert Counter(rows(table)) == before and whole < many
    files = table.groupBy("_metadata.file_path").agg(F.count_distinct(F.year("fecha")).alias("years"))
    assert files.where("years > 1").count() == 0
    year = table.where(in_files_of_year(2021))
    assert rows(reports.hires_per_department_year(year.where("year(fecha) = 2021"))) == [(2021, 1, 50)]
    assert _files_read(wh.table("hired_employees").where(in_files_of_year(2021))) < whole
    wh.append(HIRED_EMPLOYEES, spark.createDataFrame([(900, "new", dt.datetime(2021, 5, 1), 1, 1)], HIRES))
    assert wh.table("hired_employees").where(in_files_of_year(2021)).where("year(fecha) = 2021").count() == 51


def test_many_files_are_appended_apart_in_one_go(spark, scratch):
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    day = dt.datetime(2021, 1, 1)
    people = [(i, "Ana", day, 1, 1, f"{i % 5}.csv" if i % 6 else None) for i in range(60)]
    lines = spark.createDataFrame(people, f"{HIRES}, {SOURCE} string").coalesce(1)
    wh.append(HIRED_EMPLOYEES, lines, apart=True)
    assert Counter(rows(wh.with_source(HIRED_EMPLOYEES))) == Counter(people)
    files = wh.with_source(HIRED_EMPLOYEES).groupBy("_metadata.file_path").agg(F.count_distinct(F.coalesce(SOURCE, F.lit(""))).alias("n"))
    assert [n for _, n in rows(files)] == [1] * 6


def test_a_stream_takes_small_files_together(spark, scratch):
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    Path(f"{scratch}/landing").mkdir(parents=True)
    for i in range(30):
        Path(f"{scratch}/landing/{i}.csv").write_text(f"{i},Ana,2021-01-01,1,1\n")
    run_file_load_until_caught_up(
        spark, wh, f"{scratch}/landing/*.csv", f"{scratch}/zones", f"{scratch}/checkpoint", max_bytes_per_trigger=2**20
    )
    assert wh.table("hired_employees").count() == 30
    assert len(list(Path(f"{scratch}/zones").iterdir())) == 1


@pytest.mark.parametrize("few_keys", [0, 100])
def test_a_repair_touches_only_repeated_keys(spark, scratch, monkeypatch, few_keys):
    monkeypatch.setattr(load, "FEW_KEYS", few_keys)
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    day = dt.datetime(2021, 1, 1)
    unique = [(i, None if i % 2 else "Ana", day, 1, 1) for i in range(20)]
    same, unlike = (30, "Bo", None, 1, 1), [(40, "Cy", day, 1, 1), (40, "Cy", day, 1, 2), (None, "Di", day, 1, 1), (None, "Ed", day, 1, 1)]
    wh.replace(HIRED_EMPLOYEES, spark.createDataFrame([*unique, same, same, *unlike, unlike[0]], HIRES))
    repair_duplicates(wh, HIRED_EMPLOYEES, f"{scratch}/undecided")
    assert Counter(rows(wh.table("hired_employees"))) == Counter([*unique, same])
    assert Counter(rows(spark.read.parquet(f"{scratch}/undecided"))) == Counter([*unlike, unlike[0]])


def test_increments_give_back_every_state(spark, scratch):
    store = IncrementStore(spark, scratch)
    assert store.records("people") is None
    states = [[(1, "a"), (1, "a"), (2, None)], [(1, "a"), (2, None), (3, "c")], [], [(3, "c"), (3, "c")], [(3, "c"), (3, "c")]]
    paths = []
    for state in states:
        paths.append(store.back_up("people", spark.createDataFrame(state, "id long, name string")))
        # A backup that stopped leaves a folder without the mark of a complete one.
        spark.createDataFrame([(9,)], "id long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
            f"{scratch}/people/increment-{paths[-1].rsplit('-', 2)[1]}-zzz"
        )
    for path, state in zip(paths, states):
        assert Counter(rows(store.records("people", path))) == Counter(state)
    assert Counter(rows(store.records("people"))) == Counter(states[-1])


def test_corrected_files_replace_what_they_brought(spark, scratch):
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    people = [(1, "Ana", 1), (2, "Bo", 1), (3, None, 1)]
    load_deliveries(spark, wh, HIRED_EMPLOYEES, _lines(spark, ("a.csv", 1, people), ("b.csv", 1, people)))
    second = _lines(spark, ("a.csv", 1, [(1, "Ana", 2), (3, "Cy", 1), (None, "x", 1)]), ("b.csv", 1, people), ("c.csv", 1, [(9, "Di", 1)]))
    found = load_deliveries(spark, wh, HIRED_EMPLOYEES, second)
    assert set(rows(found)) == {("a.csv", "corrected", 2, 2), ("b.csv", "unchanged", 0, 0), ("c.csv", "new", 0, 1)}
    held = Counter((r["id"], r["departament_id"]) for r in wh.table("hired_employees").collect())
    assert held == Counter([(1, 2), (3, 1), (1, 1), (2, 1), (9, 1)])
    assert sorted(r["src_file"] for r in wh.table("hired_employees_rejects").collect()) == ["a.csv", "b.csv"]
    again = load_deliveries(spark, wh, HIRED_EMPLOYEES, second)
    assert {r["status"] for r in again.collect()} == {"unchanged"}
    assert Counter((r["id"], r["departament_id"]) for r in wh.table("hired_employees").collect()) == held


def test_snapshots_of_an_older_declaration(spark, scratch):
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    wh.replace(HIRED_EMPLOYEES, spark.createDataFrame([(5, "Old", dt.datetime(2020, 1, 1), 1, 1)], HIRES))
    store = SnapshotStore(spark, f"{scratch}/backup")

    def snapshot(people):
        old = spark.createDataFrame(people, "deparment_id int, datetime string, name string, id int")
        return store.write("hired_employees", old, json.dumps(record_schema(old.schema, "hired_employees")))

    renamed, added = {"fecha": "datetime", "departament_id": "deparment_id"}, {"job_id": 0}
    good = snapshot([(4, "2021-01-01 10:00:00", "Ana", 1)] * 2)
    bad = snapshot([(4, "2021-01-01 10:00:00", "Ana", 1), (4, "2021-02-30 10:00:00", "Bo", None)])
    for path, names, values, reason in [(good, renamed, {}, "job_id"), (good, {}, added, "fecha"), (bad, renamed, added, "fecha breaks bad_value")]:
        result, why = backup.restore_older_declaration(wh, HIRED_EMPLOYEES, path, names, values)
        assert result.status == backup.REFUSED and reason in why
        assert [r["id"] for r in wh.table("hired_employees").collect()] == [5]
    result, why = backup.restore_older_declaration(wh, HIRED_EMPLOYEES, good, renamed, added)
    assert (result.status, why) == (backup.RESTORED, None)
    assert rows(wh.table("hired_employees")) == [(1, "Ana", dt.datetime(2021, 1, 1, 10), 4, 0)] * 2
