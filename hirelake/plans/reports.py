"""The hiring reports.

Both reports count hires of one calendar year (or of every year). Hires are
first counted per department id and job id, which Spark combines before the
shuffle, and only those small counts meet the dimensions. The joins therefore
never move fact rows, and repeated dimension rows or shared names are handled
by summing the counts again after the join.

* Quarterly report: hires per department **name** and job **name**, counted
  per quarter. Departments sharing a name merge; hires whose department or
  job is unknown drop out.
* Above-mean report: departments, by id and name, whose hires exceed the mean
  number of hires per department id. The mean is taken over the fact table
  alone, so unknown department ids count toward it and departments without
  hires do not.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.aggregates import (
    QUARTERS,
    count_by_quarter,
    group_count,
    having_above,
    in_year,
    join_star,
    mean_group_size,
    project,
    sort_by_keys,
    sort_by_metric,
    sum_quarters,
)

DEFAULT_YEAR = 2021


def _dims(departments: DataFrame, jobs: DataFrame | None):
    d = departments.select(F.col("id").alias("departament_id"), "departament")
    j = jobs.select(F.col("id").alias("job_id"), "job") if jobs is not None else None
    return d, j


def hires_by_quarter(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """``departament, job, Q1..Q4`` for one year, sorted by both names (code point order)."""
    per_ids = count_by_quarter(in_year(hires, "fecha", year), ["departament_id", "job_id"], "fecha")
    named = join_star(per_ids, [(departments, "departament_id", "id"), (jobs, "job_id", "id")])
    return sort_by_keys(sum_quarters(named, ["departament", "job"]), ["departament", "job"])


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two quarterly reports whose counts differ: ``departament, job, old_Q1..old_Q4, new_Q1..new_Q4``.

    A department and job that one report lacks counts 0 there.
    """
    names = ["departament", "job"]
    sides = [r.select(*names, *[F.col(q).alias(f"{side}_{q}") for q in QUARTERS]) for side, r in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], names, "full").fillna(0)
    return both.where(reduce(or_, [F.col(f"old_{q}") != F.col(f"new_{q}") for q in QUARTERS]))


def hires_by_job_quarter(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """``job, Q1..Q4`` for one year over all departments: the quarterly report added up per job name."""
    return sort_by_keys(sum_quarters(hires_by_quarter(hires, departments, jobs, year), ["job"]), ["job"])


def hires_by_quarter_all_years(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """``year, departament, job, Q1..Q4``: the quarterly report of every year at once."""
    per_ids = count_by_quarter(
        hires.where(F.col("fecha").isNotNull()),
        ["departament_id", "job_id"],
        "fecha",
        extra=[F.year("fecha").alias("year")],
    )
    d, j = _dims(departments, jobs)
    named = per_ids.join(d, "departament_id").join(j, "job_id")
    return sum_quarters(named, ["year", "departament", "job"]).select(
        F.col("year").cast("int").alias("year"), "departament", "job", *QUARTERS
    ).orderBy("year", "departament", "job")


def departments_above_mean(hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``id, department, hired``: departments above the year's mean, largest first, then by id."""
    return departments_above_mean_of(group_count(in_year(hires, "fecha", year), ["departament_id"], "n"), departments)


def departments_above_mean_of(counts: DataFrame, departments: DataFrame) -> DataFrame:
    """The above-mean report from the year's hires ``n`` per ``departament_id``."""
    per_id = counts.withColumn("mean", mean_group_size("n"))
    d = departments.select("id", "departament")
    named = per_id.join(d, per_id["departament_id"] == d["id"]).groupBy("id", "departament", "mean").agg(
        F.sum("n").cast("bigint").alias("hired")
    )
    above = project(having_above(named, "hired", F.col("mean")), {"id": "id", "departament": "department", "hired": "hired"})
    return sort_by_metric(above.withColumn("id", F.col("id").cast("int")), "hired", ["id", "department"])


def hires_per_department_year(hires: DataFrame) -> DataFrame:
    """``year, departament_id, hires``: fact rows per calendar year and department id, orphans included."""
    return (
        hires.where(F.col("fecha").isNotNull())
        .groupBy(F.year("fecha").cast("int").alias("year"), "departament_id")
        .agg(F.count(F.lit(1)).alias("hires"))
    )


def mean_hires_per_department(hires: DataFrame) -> DataFrame:
    """``year, n_department_ids, n_hires, mean_hires``: the mean the above-mean report compares with."""
    per_id = hires_per_department_year(hires)
    return per_id.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_department_ids"),
        F.sum("hires").cast("bigint").alias("n_hires"),
        (F.sum("hires") / F.count(F.lit(1))).cast("double").alias("mean_hires"),
    )


def departments_above_mean_all_years(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """``year, id, department, hired``: each year's departments above that year's own mean."""
    per_id = hires_per_department_year(hires)
    with_mean = per_id.withColumn("mean", F.avg(F.col("hires").cast("double")).over(Window.partitionBy("year")))
    d = departments.select("id", "departament")
    named = with_mean.join(d, with_mean["departament_id"] == d["id"]).groupBy(
        "year", "id", "departament", "mean"
    ).agg(F.sum("hires").cast("bigint").alias("hired"))
    return (
        named.where(F.col("hired") > F.col("mean"))
        .select("year", F.col("id").cast("int").alias("id"), F.col("departament").alias("department"), "hired")
        .orderBy("year", F.desc("hired"), "id", "department")
    )
