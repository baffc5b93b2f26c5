"""The hiring reports from counts that are kept with the table.

The warehouse keeps the quarterly hires per department id and job id as a
summary of ``hired_employees``. An append counts only its own rows. Merges,
repairs and restores write the whole table and count what they write. The
reports then read the small counts instead of the hires, and always equal the
reports over the table as it stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.aggregates import QUARTERS, join_star, sort_by_keys, sum_quarters
from hirelake.plans.reports import DEFAULT_YEAR, departments_above_mean_of
from hirelake.sources.warehouse import Summary, Warehouse
from hirelake.specs import HIRED_EMPLOYEES
from hirelake.streaming.quarter_counts import quarterly_counts_by_ids

HIRE_COUNTS = Summary("hire_counts", quarterly_counts_by_ids, ("year", "departament_id", "job_id"), QUARTERS)

# Summaries of a warehouse whose reports are kept current.
REPORT_SUMMARIES = {HIRED_EMPLOYEES.name: (HIRE_COUNTS,)}


def _counts(warehouse: Warehouse, year: int) -> DataFrame:
    return warehouse.summary(HIRED_EMPLOYEES.name, HIRE_COUNTS).where(F.col("year") == year)


def hires_by_quarter(warehouse: Warehouse, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The quarterly report, ``departament, job, Q1..Q4``, from the stored counts."""
    named = join_star(_counts(warehouse, year), [(departments, "departament_id", "id"), (jobs, "job_id", "id")])
    return sort_by_keys(sum_quarters(named, ["departament", "job"]), ["departament", "job"])


def departments_above_mean(warehouse: Warehouse, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The above-mean report, ``id, department, hired``, from the stored counts."""
    hired = sum((F.col(q) for q in QUARTERS[1:]), F.col(QUARTERS[0]))
    per_id = _counts(warehouse, year).groupBy("departament_id").agg(F.sum(hired).alias("n"))
    return departments_above_mean_of(per_id, departments)
