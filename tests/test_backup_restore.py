"""Backups, restores and exports, including the ways they must fail safely."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from hirelake.operators.snapshot import record_schema_rows
from hirelake.plans import backup
from hirelake.sources.avro import read_avro
from hirelake.sources.snapshots import SnapshotStore
from hirelake.sources.warehouse import fresh_warehouse
from hirelake.specs import DEPARTMENTS, HIRED_EMPLOYEES, JOBS


@pytest.fixture()
def loaded(spark, scratch):
    # Made-up hires and departments, one hire loaded twice.
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    hires = spark.createDataFrame(
        [
            (1, "Ana", dt.datetime(2021, 1, 2, 3, 4, 5, 999000), 1, 1),
            (2, " Bo ", dt.datetime(2021, 6, 30, 23, 59, 59), 2, 1),
            (2, " Bo ", dt.datetime(2021, 6, 30, 23, 59, 59), 2, 1),
        ],
        HIRED_EMPLOYEES.schema,
    )
    wh.append(HIRED_EMPLOYEES, hires)
    wh.append(DEPARTMENTS, spark.createDataFrame([(1, "Sales"), (2, "Legal")], DEPARTMENTS.schema))
    return wh, SnapshotStore(spark, f"{scratch}/backup")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_backup_skips_missing_tables_and_round_trips(spark, loaded):
    wh, store = loaded
    results = backup.backup_tables(wh, store)
    assert [(r.table_name, r.status, r.n_records) for r in results] == [
        ("jobs", "skipped", None), ("departments", "backed_up", 2), ("hired_employees", "backed_up", 3)
    ]
    snap = store.read("hired_employees")
    assert [f.dataType.simpleString() for f in snap.schema.fields] == ["int", "string", "string", "int", "int"]
    assert _sorted(snap)[0] == (1, "Ana", "2021-01-02 03:04:05", 1, 1)
    restored = backup.restore_from_store(wh, store, ["hired_employees", "jobs", "payroll"])
    assert [(r.table_name, r.status) for r in restored] == [
        ("hired_employees", "restored"), ("jobs", "missing"), ("payroll", "unknown")
    ]
    assert restored[0].n_repeated_ids == 1
    assert _sorted(wh.table("hired_employees"))[0][2] == dt.datetime(2021, 1, 2, 3, 4, 5)
    assert wh.table("hired_employees").count() == 3
    assert backup.restore_from_store(wh, store, []) == []


def test_refused_snapshot_leaves_table(spark, loaded):
    wh, _ = loaded
    before = _sorted(wh.table("departments"))
    broken = spark.createDataFrame([(1, "x" * 256), (3, None)], "id int, departament string")
    result = backup.restore_tables(wh, {"departments": broken}, ["departments"])[0]
    assert (result.status, result.n_records, result.n_violations) == ("refused", 2, 2)
    assert _sorted(wh.table("departments")) == before


def test_snapshot_fields_match_by_name(spark, loaded):
    wh, _ = loaded
    reordered = spark.createDataFrame([("Ops", 3)], "departament string, id int")
    assert backup.restore_tables(wh, {"departments": reordered}, ["departments"])[0].status == "restored"
    assert _sorted(wh.table("departments")) == [(3, "Ops")]


def test_bad_time_text_refuses_hires(spark, loaded):
    wh, _ = loaded
    snap = spark.createDataFrame([(5, "Eve", "2021-02-30 00:00:00", 1, 1)], "id int, name string, fecha string, departament_id int, job_id int")
    assert backup.restore_tables(wh, {"hired_employees": snap}, ["hired_employees"])[0].status == "refused"
    assert wh.table("hired_employees").count() == 3


def test_corrupt_snapshot_raises_and_keeps_table(spark, loaded, scratch):
    wh, store = loaded
    folder = Path(store.table_root("departments").replace("file:", "")) / "snapshot-99999999T999999999-corrupt"
    folder.mkdir(parents=True)
    # Deliberately corrupt snapshot bytes, made up for the test.
    (folder / "part-00000.avro").write_bytes(b"not avro at all")
    (folder / "_SUCCESS").write_bytes(b"")
    with pytest.raises(Exception):
        backup.restore_from_store(wh, store, ["departments"])
    assert wh.table("departments").count() == 2


def test_out_of_range_key_fails_backup_and_keeps_previous_snapshot(spark, loaded):
    wh, store = loaded
    backup.backup_tables(wh, store, ["hired_employees"])
    first = store.latest("hired_employees")
    wh.append(HIRED_EMPLOYEES, spark.createDataFrame([(2**31, "Big", dt.datetime(2021, 1, 1), 1, 1)], HIRED_EMPLOYEES.schema))
    with pytest.raises(Exception):
        backup.backup_tables(wh, store, ["hired_employees"])
    assert store.latest("hired_employees") == first


def test_date_named_text_that_is_not_a_time_fails_backup(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/backup")
    df = spark.createDataFrame([(1, "alice")], "id int, updated_by string")
    with pytest.raises(Exception):
        backup.backup_table(store, "audit_log", df)
    assert store.latest("audit_log") is None


def test_empty_table_backs_up_and_restores(spark, scratch):
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    wh.create_if_absent(JOBS)
    store = SnapshotStore(spark, f"{scratch}/backup")
    assert backup.backup_tables(wh, store, ["jobs"])[0].n_records == 0
    assert backup.restore_from_store(wh, store, ["jobs"])[0].status == "restored"
    assert wh.table("jobs").count() == 0


def test_lossless_exports(spark, loaded, scratch):
    wh, _ = loaded
    rows = wh.table("hired_employees")
    for fmt in ("avro", "parquet"):
        path = backup.unload(rows, f"{scratch}/unload-{fmt}", "hired_employees", fmt)
        back = read_avro(spark, path) if fmt == "avro" else spark.read.parquet(path)
        assert back.schema == rows.schema
        assert _sorted(back) == _sorted(rows)


def test_record_schema_types(spark):
    schema = HIRED_EMPLOYEES.schema
    got = record_schema_rows(schema, "hired_employees")
    assert [r[3] for r in got] == ["int", "string", "string", "int", "int"]
    odd = spark.createDataFrame([(1.5, True, "x", 1)], "score double, active boolean, birth_date string, n long").schema
    assert [r[3] for r in record_schema_rows(odd, "t")] == ["float", "boolean", "string", "int"]


def test_table_over_a_single_file_takes_a_replace_then_appends(spark, scratch, data_root):
    wh = fresh_warehouse(spark, f"{scratch}/wh")
    wh.attach("jobs", str(data_root / "sf0.001" / "jobs.parquet"))
    rows = spark.createDataFrame([(1, "Analyst")], JOBS.schema)
    with pytest.raises(ValueError):
        wh.append(JOBS, rows)
    wh.replace(JOBS, rows)
    wh.append(JOBS, rows)
    assert _sorted(wh.table("jobs")) == [(1, "Analyst"), (1, "Analyst")]
