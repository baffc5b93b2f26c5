"""The hiring reports on a small star schema where likely misreadings give other answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hirelake.plans import report_docs, reports

DEPARTMENTS = [(1, "Sales"), (2, "Legal"), (3, "Ops"), (4, "Ops"), (5, "Idle")]
JOBS = [(1, "Analyst"), (2, "Clerk")]


def _hires():
    # Made-up hires: edges of quarters and years, an unknown job, six unknown departments.
    t = dt.datetime
    rows = [
        (1, t(2021, 1, 1, 0, 0, 0), 1, 1),
        (2, t(2021, 3, 31, 23, 59, 59), 1, 1),
        (3, t(2021, 4, 1, 0, 0, 0), 1, 1),
        (4, t(2021, 12, 31, 23, 59, 59), 1, 77),
        (5, t(2021, 7, 1), 2, 2),
        (6, t(2021, 9, 30), 2, 2),
        (7, t(2021, 10, 1), 2, 1),
        (8, t(2021, 2, 10), 3, 1),
        (9, t(2021, 11, 10), 4, 1),
        *[(i, t(2021, 5, 5), 99, 1) for i in range(10, 16)],
        (16, t(2020, 12, 31, 23, 59, 59), 2, 1),
        (17, t(2022, 1, 1), 2, 1),
    ]
    return [(i, f"Person {i}", f, d, j) for i, f, d, j in rows]


@pytest.fixture()
def star(spark):
    hires = spark.createDataFrame(_hires(), "id bigint, name string, fecha timestamp_ntz, departament_id int, job_id int")
    deps = spark.createDataFrame(DEPARTMENTS, "id int, departament string")
    jobs = spark.createDataFrame(JOBS, "id int, job string")
    return hires, deps, jobs


def test_quarterly_report(star):
    got = [tuple(r) for r in reports.hires_by_quarter(*star, year=2021).collect()]
    assert got == [
        ("Legal", "Analyst", 0, 0, 0, 1),
        ("Legal", "Clerk", 0, 0, 2, 0),
        ("Ops", "Analyst", 1, 0, 0, 1),
        ("Sales", "Analyst", 2, 1, 0, 0),
    ]


def test_above_mean_report(star):
    hires, deps, _ = star
    assert [tuple(r) for r in reports.departments_above_mean(hires, deps, 2021).collect()] == [(1, "Sales", 4)]
    assert reports.departments_above_mean(hires, deps, 2019).count() == 0
    assert reports.hires_by_quarter(*star, year=2019).count() == 0


def test_reports_with_every_table_loaded_twice(star):
    hires, deps, jobs = (df.unionAll(df) for df in star)
    got = [tuple(r) for r in reports.hires_by_quarter(hires, deps, jobs, 2021).collect()]
    assert got[0] == ("Legal", "Analyst", 0, 0, 0, 8)
    assert [tuple(r) for r in reports.departments_above_mean(hires, deps, 2021).collect()] == [
        (1, "Sales", 16),
        (2, "Legal", 12),
    ]


def test_json_documents_keep_key_and_row_order(star):
    doc = json.loads(report_docs.hires_by_quarter_json(*star, year=2021).first()["json"])
    assert list(doc[0]) == ["departament", "job", "Q1", "Q2", "Q3", "Q4"]
    assert [(d["departament"], d["job"]) for d in doc] == [("Legal", "Analyst"), ("Legal", "Clerk"), ("Ops", "Analyst"), ("Sales", "Analyst")]
    hires, deps, _ = star
    above = json.loads(report_docs.departments_above_mean_json(hires, deps, 2021).first()["json"])
    assert above == [{"id": 1, "department": "Sales", "hired": 4}]
    assert report_docs.departments_above_mean_json(hires, deps, 2019).first()["json"] == "[]"


def test_all_years_agree_with_each_year(star):
    hires, deps, jobs = star
    every = reports.hires_by_quarter_all_years(hires, deps, jobs)
    for year in (2020, 2021, 2022):
        one = [tuple(r) for r in reports.hires_by_quarter(hires, deps, jobs, year).collect()]
        assert [tuple(r)[1:] for r in every.where(f"year = {year}").collect()] == one
        above = [tuple(r) for r in reports.departments_above_mean(hires, deps, year).collect()]
        every_above = reports.departments_above_mean_all_years(hires, deps).where(f"year = {year}")
        assert [tuple(r)[1:] for r in every_above.collect()] == above
    means = {r["year"]: r["mean_hires"] for r in reports.mean_hires_per_department(hires).collect()}
    assert means[2021] == 3.0


def test_quarter_sums_equal_pairings(star):
    hires, deps, jobs = star
    report = reports.hires_by_quarter(hires, deps, jobs, 2021)
    total = sum(sum(r[2:]) for r in report.collect())
    pairings = (
        hires.where("fecha >= '2021-01-01' and fecha < '2022-01-01'")
        .join(deps, hires.departament_id == deps.id)
        .join(jobs, hires.job_id == jobs.id)
        .count()
    )
    assert total == pairings == 8
