"""The two reports as the JSON arrays a caller receives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.aggregates import QUARTERS
from hirelake.plans.reports import DEFAULT_YEAR, departments_above_mean, hires_by_quarter
from hirelake.sources.json_docs import json_array


def hires_by_quarter_json(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Objects ``{departament, job, Q1..Q4}`` sorted by department then job name."""
    report = hires_by_quarter(hires, departments, jobs, year)
    return json_array(
        report, ["departament", "job", *QUARTERS], [F.col("departament"), F.col("job")]
    )


def departments_above_mean_json(hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Objects ``{id, department, hired}``, largest ``hired`` first, then by id."""
    report = departments_above_mean(hires, departments, year)
    return json_array(
        report, ["id", "department", "hired"], [-F.col("hired"), F.col("id"), F.col("department")]
    )
