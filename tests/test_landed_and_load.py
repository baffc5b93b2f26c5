"""Reading landed files, classifying lines and loading them."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from hirelake.operators.cleaning import classify_lines
from hirelake.plans.load import (
    FAIL,
    FAILED,
    LOADED,
    REJECT,
    SKIPPED,
    LoadJournal,
    Zones,
    load_landing,
    load_lines,
    load_staged,
    load_tables_resumable,
    merge_lines,
    repair_duplicates,
)
from hirelake.sources.landed import read_landed
from hirelake.sources.warehouse import fresh_warehouse
from hirelake.sources.zones import read_zone
from hirelake.specs import DEPARTMENTS, HIRED_EMPLOYEES, JOBS

# A made-up dirty hires file: missing fields, a null marker, a short line, a blank
# line, quotes and commas inside a name, a pipe, fractional keys and a one-space name.
DIRTY_HIRES = "\n".join(
    [
        "1,Ana Soto,2021-01-15T09:00:00Z,1,1",
        "2,,2021-02-01T10:00:00Z,1,1",
        "3,Luis Paz,,1,2",
        "4,Eva Rey,2021-04-01T00:00:00Z,,2",
        "5,NA,2021-05-05T05:05:05Z,2,1",
        "6,Short Row",
        "",
        '7,"Ruiz, ""Tito""",2021-06-30T23:59:59Z,2,2',
        "8,Pipe|Name,2021-07-01T00:00:00Z,2.0,1.9",
        "9, ,2021-12-31T23:59:59Z,3,1",
        "",
    ]
)


def _land(folder: str, name: str, text: str) -> str:
    path = Path(folder.replace("file:", ""))
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text(text, encoding="utf-8")
    return str(path)


def test_read_landed_binds_by_position_and_numbers_lines(spark, scratch):
    folder = _land(scratch, "hired_employees.csv", DIRTY_HIRES + '10,a,2021-01-01,1,1,"x,y",z\n')
    df = read_landed(spark, f"{folder}/*.csv", HIRED_EMPLOYEES.file_names)
    got = {r["line_no"]: r for r in df.collect()}
    assert len(got) == 10 and 7 not in got
    assert got[8]["name"] == 'Ruiz, "Tito"'
    assert got[6]["name"] == "Short Row" and got[6]["datetime"] is None and got[6]["job_id"] is None
    assert got[10]["name"] == " " and got[10]["overflow"] is None
    assert got[11]["overflow"] == '"x,y",z'
    assert got[5]["name"] == "NA"


def test_dirty_file_splits_into_valid_and_rejected(spark, scratch):
    folder = _land(scratch, "hired_employees.csv", DIRTY_HIRES)
    lines = read_landed(spark, f"{folder}/*.csv", HIRED_EMPLOYEES.file_names)
    classified = classify_lines(lines, HIRED_EMPLOYEES)
    status = {r["id"]: r["status"] for r in classified.collect()}
    assert status == {"1": "valid", "2": "rejected", "3": "rejected", "4": "rejected", "5": "rejected",
                      "6": "rejected", "7": "valid", "8": "valid", "9": "valid"}
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    zones = Zones(f"{scratch}/zones")
    result = load_lines(spark, wh, HIRED_EMPLOYEES, lines, zones)
    assert (result.status, result.n_read, result.n_rejected, result.n_bad, result.n_loaded) == (LOADED, 9, 5, 0, 4)
    table = {r["id"]: r for r in wh.table("hired_employees").collect()}
    assert table[7]["name"] == 'Ruiz, "Tito"'
    assert (table[8]["departament_id"], table[8]["job_id"]) == (2, 1)
    assert table[9]["name"] == " "
    assert table[1]["fecha"] == dt.datetime(2021, 1, 15, 9, 0)
    rejects = read_zone(spark, zones.rejects("hired_employees"), HIRED_EMPLOYEES.file_names)
    assert sorted(r["id"] for r in rejects.collect()) == ["2", "3", "4", "5", "6"]
    assert {r["id"]: r["name"] for r in rejects.collect()}["5"] is None
    clean = read_zone(spark, zones.clean("hired_employees"), HIRED_EMPLOYEES.file_names)
    assert {r["id"]: (r["name"], r["deparment_id"]) for r in clean.collect()}["8"] == ("Pipe|Name", "2")
    # A second load of a clean file replaces the reject zone with an empty one and appends again.
    clean_folder = _land(f"{scratch}/second", "hired_employees.csv", "1,Ana Soto,2021-01-15T09:00:00Z,1,1\n")
    load_lines(spark, wh, HIRED_EMPLOYEES, read_landed(spark, f"{clean_folder}/*.csv", HIRED_EMPLOYEES.file_names), zones)
    assert read_zone(spark, zones.rejects("hired_employees"), HIRED_EMPLOYEES.file_names).count() == 0
    assert wh.table("hired_employees").count() == 5


@pytest.mark.parametrize("bad_line", ["11,Bad Job,2021-01-01,1,abc", "12,Bad Day,2021-02-30,1,1", "13,Extra,2021-01-01,1,1,more"])
def test_bad_value_fails_or_is_quarantined(spark, scratch, bad_line):
    folder = _land(scratch, "hired_employees.csv", "1,Ana Soto,2021-01-15T09:00:00Z,1,1\n" + bad_line + "\n")
    lines = read_landed(spark, f"{folder}/*.csv", HIRED_EMPLOYEES.file_names)
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    failed = load_lines(spark, wh, HIRED_EMPLOYEES, lines, Zones(f"{scratch}/z1"), FAIL)
    assert (failed.status, failed.n_bad, failed.n_loaded) == (FAILED, 1, 0)
    assert wh.table("hired_employees").count() == 0
    zones = Zones(f"{scratch}/z2")
    ok = load_lines(spark, wh, HIRED_EMPLOYEES, lines, zones, REJECT)
    assert (ok.status, ok.n_loaded) == (LOADED, 1)
    assert read_zone(spark, zones.rejects("hired_employees"), HIRED_EMPLOYEES.file_names).count() == 1


def test_long_names_are_cut_to_255_characters(spark, scratch):
    folder = _land(scratch, "hired_employees.csv", f"1,{'x' * 300},2021-01-15,1,1\n2,{'ñ' * 256},2021-01-15,1,1\n")
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    load_lines(spark, wh, HIRED_EMPLOYEES, read_landed(spark, f"{folder}/*.csv", HIRED_EMPLOYEES.file_names), Zones(f"{scratch}/z"))
    assert sorted(len(r["name"]) for r in wh.table("hired_employees").collect()) == [255, 255]


def test_load_action_and_resume(spark, scratch):
    landing = _land(scratch, "jobs.csv", "1,Analyst\n2,Clerk\nNULL,Ghost\n")
    _land(scratch, "departments.csv", "1,Sales\n 2,Legal\n3.0,Ops\n")
    _land(scratch, "hired_employees.csv", DIRTY_HIRES + "20,Bad,2021-01-01,1,x\n")
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    zones = Zones(f"{scratch}/zones")
    results = load_landing(spark, wh, landing, zones)
    assert [(r.table_name, r.status) for r in results] == [("jobs", LOADED), ("departments", LOADED), ("hired_employees", FAILED)]
    assert sorted(r["id"] for r in wh.table("departments").collect()) == [1, 2, 3]
    assert load_landing(spark, wh, f"{scratch}/nowhere", zones)[0].status == "not_run"
    # Resuming skips the tables already loaded from the same source.
    journal = LoadJournal(spark, f"{scratch}/journal")
    sources = {t: read_landed(spark, f"{landing}/{t}*.csv", spec.file_names, False)
               for t, spec in (("jobs", JOBS), ("departments", DEPARTMENTS), ("hired_employees", HIRED_EMPLOYEES))}
    wh2 = fresh_warehouse(spark, f"{scratch}/wh2")
    first = load_tables_resumable(spark, wh2, sources, zones, journal, FAIL)
    second = load_tables_resumable(spark, wh2, sources, zones, journal, REJECT)
    assert [r.status for r in first] == [LOADED, LOADED, FAILED]
    assert [r.status for r in second] == [SKIPPED, SKIPPED, LOADED]
    assert wh2.table("jobs").count() == 2 and wh2.table("hired_employees").count() == 4


def test_staged_clean_zone_loads_back(spark, scratch):
    folder = _land(scratch, "hired_employees.csv", DIRTY_HIRES)
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    zones = Zones(f"{scratch}/zones")
    load_lines(spark, wh, HIRED_EMPLOYEES, read_landed(spark, f"{folder}/*.csv", HIRED_EMPLOYEES.file_names), zones)
    wh2 = fresh_warehouse(spark, f"{scratch}/wh2")
    result = load_staged(spark, wh2, HIRED_EMPLOYEES, zones.clean("hired_employees"))
    assert result.status == LOADED
    cols = HIRED_EMPLOYEES.names
    assert sorted(map(tuple, wh2.table("hired_employees").select(cols).collect())) == sorted(
        map(tuple, wh.table("hired_employees").select(cols).collect())
    )


def test_line_numbers_survive_file_splits(spark, scratch):
    lines = [f"{i},Name {i},2021-01-01,1,1" for i in range(1, 3001)]
    folder = _land(scratch, "hired_employees_big.csv", "\n".join(lines) + "\n")
    _land(scratch, "hired_employees_small.csv", "1,a,2021-01-01,1,1\n2,b,2021-01-01,1,1\n")
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_landed(spark, f"{folder}/*.csv", HIRED_EMPLOYEES.file_names)
        assert df.rdd.getNumPartitions() > 10
        got = [(r["src_file"], r["line_no"], r["id"]) for r in df.collect()]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    big = sorted((n, i) for f, n, i in got if f == "hired_employees_big.csv")
    assert big == [(n, str(n)) for n in range(1, 3001)]
    assert sorted((n, i) for f, n, i in got if f == "hired_employees_small.csv") == [(1, "1"), (2, "2")]


def test_resume_after_crash_between_append_and_journal_loads_once(spark, scratch):
    folder = _land(scratch, "hired_employees.csv", DIRTY_HIRES)
    lines = read_landed(spark, f"{folder}/*.csv", HIRED_EMPLOYEES.file_names, False)
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    zones = Zones(f"{scratch}/zones")
    journal = LoadJournal(spark, f"{scratch}/journal")
    # A load that appended its rows but stopped before recording that it finished.
    journal.record("hired_employees", 1, "b-0", finished=False)
    load_lines(spark, wh, HIRED_EMPLOYEES, lines, zones, FAIL, batch="b-0")
    assert wh.table("hired_employees").count() == 4
    results = load_tables_resumable(spark, wh, {"hired_employees": lines}, zones, journal)
    assert [r.status for r in results] == [LOADED]
    assert wh.table("hired_employees").count() == 4
    again = load_tables_resumable(spark, wh, {"hired_employees": lines}, zones, journal)
    assert [r.status for r in again] == [SKIPPED]
    # Without resuming, a second run appends again.
    load_tables_resumable(spark, wh, {"hired_employees": lines}, zones, journal, skip_loaded=False)
    assert wh.table("hired_employees").count() == 8


def test_resume_takes_only_new_files(spark, scratch):
    folder = _land(scratch, "hired_employees_1.csv", "1,Ana,2021-01-15,1,1\n2,Bo,2021-05-01,1,2\n")
    wh, zones = fresh_warehouse(spark, f"{scratch}/wh"), Zones(f"{scratch}/zones")
    journal = LoadJournal(spark, f"{scratch}/journal")

    def run():
        lines = read_landed(spark, f"{folder}/*.csv", HIRED_EMPLOYEES.file_names, False)
        return load_tables_resumable(spark, wh, {"hired_employees": lines}, zones, journal, REJECT)[0].status

    assert run() == LOADED
    _land(scratch, "hired_employees_2.csv", "3,Cy,2021-08-01,2,1\n4,Di,yesterday,2,1\n")
    assert [run(), run()] == [LOADED, SKIPPED]
    assert sorted(r["id"] for r in wh.table("hired_employees").collect()) == [1, 2, 3]
    assert sorted(map(tuple, journal.history().collect())) == [
        (1, "hired_employees", "hired_employees_1.csv", 2, 0, 2),
        (2, "hired_employees", "hired_employees_2.csv", 2, 1, 1),
    ]


def test_merge_keeps_the_newest_line_of_an_id(spark, scratch):
    # Made-up hires: id 1 is sent three times, id 2 isn't sent again, id 3 only as a bad line.
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    old = [(1, "Old", "2020-01-01"), (1, "Older", "2020-01-01"), (2, "Bo", "2020-01-01"), (2, "Bo", "2020-01-01"), (3, "Cy", "2020-01-01")]
    table = spark.createDataFrame(old, "id long, name string, day string")
    wh.append(HIRED_EMPLOYEES, table.selectExpr("id", "name", "cast(day as timestamp_ntz) fecha", "1 departament_id", "1 job_id"))
    sent = [
        ("a.csv", 1, "2021-01-02", "1", "First"), ("b.csv", 1, "2021-01-02", "1.0", "Second"),
        ("b.csv", 2, "2021-01-02", " 1 ", "Third"), ("z.csv", 9, "2021-01-01", "1", "Early"), ("b.csv", 3, "2021-01-02", "3x", "Bad"),
    ]
    lines = spark.createDataFrame(sent, "src_file string, line_no long, landed_at string, id string, name string").selectExpr(
        "*", "'2021-01-01' datetime", "'1' deparment_id", "'1' job_id"
    )
    for _ in range(2):
        merge_lines(spark, wh, HIRED_EMPLOYEES, lines, Zones(f"{scratch}/zones"))
        got = sorted((r["id"], r["name"]) for r in wh.table("hired_employees").collect())
        assert got == [(1, "Third"), (2, "Bo"), (2, "Bo"), (3, "Cy")]


def test_repair_keeps_equal_rows_once_and_quarantines_the_rest(spark, scratch):
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    rows = [(1, "Ana"), (1, "Ana"), (2, "Bo"), (3, "Cy"), (3, "Cy "), (3, "Cy")]
    table = spark.createDataFrame(rows, "id long, name string")
    wh.append(HIRED_EMPLOYEES, table.selectExpr("*", "timestamp_ntz'2020-01-01' fecha", "1 departament_id", "1 job_id"))
    repair_duplicates(wh, HIRED_EMPLOYEES, f"{scratch}/quarantine")
    assert sorted((r["id"], r["name"]) for r in wh.table("hired_employees").collect()) == [(1, "Ana"), (2, "Bo")]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 3


def test_load_options_change_missing_fields_and_width(spark, scratch):
    # Made-up names: two look like null markers, one is longer in bytes than in characters.
    rows = [("1", "None", "1"), ("2", "NA", "1"), ("3", "é" * 200, "1"), ("4", "NULL", "1"), ("5", "Ana", "None")]
    lines = spark.createDataFrame(rows, "id string, name string, job_id string").selectExpr(
        "*", "'2021-01-01' datetime", "'1' deparment_id"
    )
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    result = load_lines(
        spark, wh, HIRED_EMPLOYEES, lines, Zones(f"{scratch}/zones"), REJECT, markers=("NULL", "N/A"), width_unit="bytes"
    )
    assert (result.n_rejected, result.n_bad, result.n_loaded) == (1, 1, 3)
    assert {r["id"]: r["name"] for r in wh.table("hired_employees").collect()} == {1: "None", 2: "NA", 3: "é" * 127}
